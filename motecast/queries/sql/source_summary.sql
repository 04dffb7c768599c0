-- uses: clean_readings clean_weather regional_air_emissions
WITH everything (source, key, time, year) AS (
    SELECT 'air', code_station, datetime_debut, year(datetime_debut) FROM clean_readings
    UNION ALL SELECT 'weather', code_station_meteo, datetime_meteo, year(datetime_meteo) FROM clean_weather
    UNION ALL SELECT 'register', identifiant, NULL, annee FROM regional_air_emissions
)
SELECT
    s.source,
    count(e.source) AS n_rows,
    count(DISTINCT key) AS n_keys,
    min(time) AS first_time,
    max(time) AS last_time,
    list_sort(list_distinct(list(DISTINCT year::INTEGER))) AS years
FROM (VALUES ('air'), ('weather'), ('register')) s(source)
LEFT JOIN everything e ON e.source = s.source
GROUP BY s.source
