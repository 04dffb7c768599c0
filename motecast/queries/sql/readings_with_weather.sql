-- uses: nearest_weather_station
SELECT
    r.line_id, w.line_id AS weather_line_id, r.code_station, datetime_debut, pm25_brute,
    n.code_station_meteo, distance_km,
    vent_vitesse_ms, vent_direction_deg, temperature_c, humidite_pct, pluie_mm
FROM clean_readings r
LEFT JOIN nearest_weather_station n ON n.code_station = r.code_station
LEFT JOIN clean_weather w
    ON w.code_station_meteo = n.code_station_meteo AND datetime_meteo = date_trunc('hour', datetime_debut)
