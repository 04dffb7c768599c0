-- uses: clean_readings
SELECT line_id, code_station, datetime_debut, pm25_brute
FROM clean_readings
WHERE code_station IS NOT NULL AND datetime_debut IS NOT NULL
