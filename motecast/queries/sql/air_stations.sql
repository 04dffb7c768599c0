-- uses: clean_readings
SELECT
    code_station,
    first(nom_station ORDER BY line_id) FILTER (nom_station IS NOT NULL) AS nom_station,
    first(type_station ORDER BY line_id) FILTER (type_station IS NOT NULL) AS type_station,
    first(lat ORDER BY line_id) FILTER (lat IS NOT NULL) AS lat,
    first(lon ORDER BY line_id) FILTER (lon IS NOT NULL) AS lon,
    count(*) AS n_rows
FROM clean_readings
WHERE code_station IS NOT NULL
GROUP BY code_station
