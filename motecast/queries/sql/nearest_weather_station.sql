-- uses: air_stations complete_weather_stations
SELECT
    code_station,
    code_station_meteo,
    nom_station_meteo,
    2 * 6371.0 * asin(sqrt(
        sin(radians(lat_meteo - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lat_meteo)) * sin(radians(lon_meteo - lon) / 2) ** 2
    )) AS distance_km
FROM air_stations
LEFT JOIN complete_weather_stations
    ON abs(lat) <= 90 AND abs(lon) <= 180 AND abs(lat_meteo) <= 90 AND abs(lon_meteo) <= 180
QUALIFY row_number() OVER (PARTITION BY code_station ORDER BY distance_km, code_station_meteo) = 1
