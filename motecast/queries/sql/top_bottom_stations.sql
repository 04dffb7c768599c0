-- uses: finite_history
WITH stations AS (
    SELECT
        nom_station,
        avg(pm25_brute) AS mean,
        stddev_samp(pm25_brute) AS std,
        count(*) AS n,
        row_number() OVER (ORDER BY round_even(round(100 * mean, 7), 0) DESC, nom_station) AS from_top,
        count(*) OVER () + 1 - from_top AS from_bottom
    FROM finite_history
    WHERE nom_station IS NOT NULL AND pm25_brute IS NOT NULL
    GROUP BY nom_station
)
SELECT 'top' AS side, from_top::INTEGER AS rank, nom_station, mean, std, n FROM stations WHERE from_top <= 5
UNION ALL
SELECT 'bottom', from_bottom::INTEGER, nom_station, mean, std, n FROM stations WHERE from_bottom <= 5
