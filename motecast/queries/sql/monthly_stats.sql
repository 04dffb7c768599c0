-- uses: timed_values
SELECT
    month(datetime_debut)::INTEGER AS mois,
    ['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Juin', 'Juil', 'Août', 'Sep', 'Oct', 'Nov', 'Déc'][month(datetime_debut)]
        AS month_name,
    round_even(round(100 * avg(pm25_brute), 7), 0) / 100 AS mean,
    round_even(round(100 * stddev_samp(pm25_brute), 7), 0) / 100 AS std,
    round_even(round(100 * min(pm25_brute), 7), 0) / 100 AS min_value,
    round_even(round(100 * max(pm25_brute), 7), 0) / 100 AS max_value
FROM timed_values
GROUP BY 1, 2
