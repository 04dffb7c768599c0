-- uses: history_values
WITH variables AS (
    SELECT [
        'lat', 'lon', 'pm25_brute', 'vent_vitesse_ms', 'vent_direction_deg', 'temperature_c', 'humidite_pct',
        'pluie_mm', 'nb_installations_5km', 'depasse_seuil_24h'
    ] AS names
),
pairs AS (
    SELECT var_x, unnest(names) AS var_y FROM (SELECT names, unnest(names) AS var_x FROM variables)
),
usable AS (
    FROM history_values WHERE variable <> 'depasse_seuil_24h' OR value IN (0, 1)
),
points AS (
    SELECT a.variable AS var_x, b.variable AS var_y, a.value AS x, b.value AS y
    FROM usable a JOIN usable b USING (row_id)
)
SELECT var_x, var_y, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs LEFT JOIN points USING (var_x, var_y)
GROUP BY var_x, var_y
