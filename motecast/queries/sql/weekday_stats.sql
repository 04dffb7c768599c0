-- uses: timed_values
SELECT
    (isodow(datetime_debut) - 1)::INTEGER AS jour_semaine,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(datetime_debut)] AS day_name,
    round_even(round(100 * avg(pm25_brute), 7), 0) / 100 AS mean,
    round_even(round(100 * stddev_samp(pm25_brute), 7), 0) / 100 AS std,
    count(*) AS n
FROM timed_values
GROUP BY 1, 2
