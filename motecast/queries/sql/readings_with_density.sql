-- uses: industrial_density
SELECT line_id, code_station, annee, pm25_brute, nb_installations_5km, densite_emission_pm_kg
FROM (SELECT *, year(datetime_debut)::INTEGER AS annee FROM clean_readings)
LEFT JOIN industrial_density USING (code_station, annee)
