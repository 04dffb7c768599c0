-- uses: finite_history
SELECT
    nom_station,
    lat,
    lon,
    avg(pm25_brute) AS mean_pm25,
    avg(nb_installations_5km) AS mean_installations,
    avg(lat) OVER () AS centre_lat,
    avg(lon) OVER () AS centre_lon
FROM finite_history
WHERE year(datetime_debut) = 2024 AND nom_station IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY nom_station, lat, lon
