-- uses: lagged_history
SELECT
    row_id, code_station, nom_station, datetime_debut,
    pm25_lag1h, pm25_lag6h, pm25_lag24h, pm25_roll24h, pm25_roll72h,
    vent_vitesse_ms, vent_direction_deg, temperature_c, humidite_pct, pluie_mm, nb_installations_5km,
    hour(datetime_debut)::INTEGER AS heure,
    (isodow(datetime_debut) - 1)::INTEGER AS jour_semaine,
    month(datetime_debut)::INTEGER AS mois,
    (isodow(datetime_debut) >= 6)::INTEGER AS is_weekend,
    depasse_seuil_24h
FROM lagged_history
WHERE COLUMNS(*) IS NOT NULL AND depasse_seuil_24h IN (0, 1)
