-- uses: timed_values
SELECT
    CASE
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '03-21' AND '06-20' THEN 'printemps'
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '06-21' AND '09-22' THEN 'ete'
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '09-23' AND '12-20' THEN 'automne'
        WHEN datetime_debut IS NOT NULL THEN 'hiver'
    END AS saison,
    list_position(['hiver', 'printemps', 'ete', 'automne'], saison) AS season_no,
    round_even(round(100 * avg(pm25_brute), 7), 0) / 100 AS mean,
    count(*) AS n
FROM timed_values
GROUP BY saison
