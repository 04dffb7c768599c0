SELECT
    nom_station,
    count(*) FILTER (depasse_seuil_24h = 1) AS exceedance_rows,
    count(DISTINCT datetime_debut::DATE) FILTER (depasse_seuil_24h = 1) AS exceedance_days,
    row_number() OVER (ORDER BY exceedance_rows DESC, nom_station) AS rank
FROM station_hours
WHERE nom_station IS NOT NULL
GROUP BY nom_station
