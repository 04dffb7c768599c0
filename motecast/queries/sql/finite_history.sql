SELECT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN isfinite(pm25_brute) THEN pm25_brute END AS pm25_brute,
    CASE WHEN isfinite(vent_vitesse_ms) THEN vent_vitesse_ms END AS vent_vitesse_ms,
    CASE WHEN isfinite(vent_direction_deg) THEN vent_direction_deg END AS vent_direction_deg,
    CASE WHEN isfinite(temperature_c) THEN temperature_c END AS temperature_c,
    CASE WHEN isfinite(humidite_pct) THEN humidite_pct END AS humidite_pct,
    CASE WHEN isfinite(pluie_mm) THEN pluie_mm END AS pluie_mm
)
FROM station_hours
