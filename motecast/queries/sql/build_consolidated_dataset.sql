-- uses: staged_series_values industrial_density calendar_features
WITH wide AS (
    SELECT
        line_id, weather_line_id, distance_km, peak,
        max(complete) FILTER (variable = 'pm25_brute') AS pm25_brute,
        max(complete) FILTER (variable = 'vent_vitesse_ms') AS vent_vitesse_ms,
        max(complete) FILTER (variable = 'vent_direction_deg') AS vent_direction_deg,
        max(complete) FILTER (variable = 'temperature_c') AS temperature_c,
        max(complete) FILTER (variable = 'humidite_pct') AS humidite_pct,
        max(complete) FILTER (variable = 'pluie_mm') AS pluie_mm
    FROM staged_series_values
    GROUP BY line_id, weather_line_id, distance_km, peak
)
SELECT
    line_id, weather_line_id, datetime_debut, code_station, nom_station, type_station, lat, lon, distance_km,
    pm25_brute, vent_vitesse_ms, vent_direction_deg, temperature_c, humidite_pct, pluie_mm,
    coalesce(nb_installations_5km, 0) AS nb_installations_5km,
    heure, jour_semaine, mois, annee, is_weekend, saison,
    lag(pm25_brute, 1) OVER series AS pm25_lag1h,
    lag(pm25_brute, 6) OVER series AS pm25_lag6h,
    lag(pm25_brute, 24) OVER series AS pm25_lag24h,
    CASE WHEN count(pm25_brute) OVER last24 >= 12 THEN avg(pm25_brute) OVER last24 END AS pm25_roll24h,
    CASE WHEN count(pm25_brute) OVER last72 >= 36 THEN avg(pm25_brute) OVER last72 END AS pm25_roll72h,
    (peak > 25)::INTEGER AS depasse_seuil_24h
FROM wide
JOIN (SELECT line_id, code_station, nom_station, type_station, lat, lon FROM clean_readings) USING (line_id)
JOIN calendar_features USING (line_id)
LEFT JOIN industrial_density USING (code_station, annee)
WINDOW
    series AS (PARTITION BY code_station ORDER BY datetime_debut, line_id, weather_line_id),
    last24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last72 AS (series ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING)
QUALIFY peak IS NOT NULL
