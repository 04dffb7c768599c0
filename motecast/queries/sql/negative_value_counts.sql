-- uses: clean_weather finite_history
WITH numbers AS (
    SELECT CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT replace(valeur_brute, ',', '.') AS text FROM air_readings)
),
quantities (table_name, column_name, value) AS (
    SELECT 'air_readings', 'pm25_brute', CASE WHEN isfinite(number) THEN number END FROM numbers
    UNION ALL
    SELECT 'weather_hours', name, value
    FROM clean_weather UNPIVOT INCLUDE NULLS (value FOR name IN (vent_vitesse_ms, humidite_pct, pluie_mm))
    UNION ALL
    SELECT 'station_hours', name, value
    FROM finite_history UNPIVOT INCLUDE NULLS (
        value FOR name IN (pm25_brute, vent_vitesse_ms, humidite_pct, pluie_mm, nb_installations_5km)
    )
),
audited (table_name, column_name) AS (
    SELECT 'air_readings', 'pm25_brute'
    UNION ALL SELECT 'weather_hours', unnest(['vent_vitesse_ms', 'humidite_pct', 'pluie_mm'])
    UNION ALL SELECT 'station_hours',
        unnest(['pm25_brute', 'vent_vitesse_ms', 'humidite_pct', 'pluie_mm', 'nb_installations_5km'])
)
SELECT
    table_name,
    column_name,
    count(value) AS n_values,
    count(*) FILTER (value < 0) AS negatives,
    min(value) AS min_value
FROM audited LEFT JOIN quantities USING (table_name, column_name)
GROUP BY table_name, column_name
