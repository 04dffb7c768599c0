-- uses: history_values
WITH variables AS (
    SELECT [
        'pm25_brute', 'vent_vitesse_ms', 'vent_direction_deg', 'temperature_c', 'humidite_pct', 'pluie_mm'
    ] AS names
),
pairs AS (
    SELECT var_x, unnest(names) AS var_y FROM (SELECT names, unnest(names) AS var_x FROM variables)
),
points AS (
    SELECT a.variable AS var_x, b.variable AS var_y, a.value AS x, b.value AS y
    FROM history_values a JOIN history_values b USING (row_id)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY var_x, var_y ORDER BY x)
            + (count(*) OVER (PARTITION BY var_x, var_y, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY var_x, var_y ORDER BY y)
            + (count(*) OVER (PARTITION BY var_x, var_y, y) - 1) / 2 AS rank_y
    FROM points JOIN pairs USING (var_x, var_y)
)
SELECT var_x, var_y, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS r
FROM pairs LEFT JOIN ranked USING (var_x, var_y)
GROUP BY var_x, var_y
