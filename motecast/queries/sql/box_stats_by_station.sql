-- uses: finite_history
WITH grouped AS (
    SELECT nom_station, pm25_brute AS value FROM finite_history
),
boxes AS (
    SELECT
        nom_station,
        count(*) AS n,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        1.5 * (q3 - q1) + 1e-9 AS reach
    FROM grouped
    WHERE value IS NOT NULL
    GROUP BY nom_station
)
SELECT
    nom_station, n, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - reach)) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + reach)) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN q1 - reach AND q3 + reach) AS outliers
FROM boxes JOIN grouped USING (nom_station)
GROUP BY nom_station, n, q1, median, q3
