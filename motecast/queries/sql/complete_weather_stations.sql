-- uses: clean_weather
SELECT
    code_station_meteo,
    first(nom_station_meteo ORDER BY line_id) FILTER (nom_station_meteo IS NOT NULL) AS nom_station_meteo,
    first(lat_meteo ORDER BY line_id) FILTER (lat_meteo IS NOT NULL) AS lat_meteo,
    first(lon_meteo ORDER BY line_id) FILTER (lon_meteo IS NOT NULL) AS lon_meteo,
    count(temperature_c) AS n_temperature,
    count(vent_vitesse_ms) AS n_wind,
    count(pluie_mm) AS n_rain,
    count(humidite_pct) AS n_humidity
FROM clean_weather
WHERE code_station_meteo IS NOT NULL
GROUP BY code_station_meteo
HAVING least(n_temperature, n_wind, n_rain, n_humidity) >= 1000
