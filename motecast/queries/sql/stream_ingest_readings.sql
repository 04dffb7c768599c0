-- uses: clean_readings
SELECT
    line_id, datetime_debut, code_station, nom_station, pm25_brute,
    year(datetime_debut)::INTEGER AS annee, quarter(datetime_debut)::INTEGER AS trimestre
FROM clean_readings
WHERE starts_with(code_station, 'FR04') AND datetime_debut IS NOT NULL
