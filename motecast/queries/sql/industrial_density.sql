-- uses: plants_near_stations
SELECT
    code_station,
    annee,
    count(identifiant) AS nb_installations_5km,
    coalesce(sum(emission_kg), 0) AS densite_emission_pm_kg
FROM (SELECT code_station, unnest((SELECT list(DISTINCT annee) FROM particle_releases)) AS annee FROM air_stations)
LEFT JOIN plants_near_stations USING (code_station, annee)
GROUP BY code_station, annee
