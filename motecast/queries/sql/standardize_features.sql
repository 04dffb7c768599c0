-- uses: temporal_split
WITH features AS (
    UNPIVOT (SELECT * EXCLUDE (code_station, nom_station, datetime_debut, depasse_seuil_24h) FROM model_matrix)
    ON COLUMNS(* EXCLUDE (row_id))
),
scales AS (
    SELECT name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM features JOIN temporal_split USING (row_id)
    WHERE split = 'train'
    GROUP BY name
)
PIVOT (
    SELECT row_id, split, 'z_' || name AS z_name, (value - mean) / scale AS z
    FROM features JOIN temporal_split USING (row_id) JOIN scales USING (name)
)
ON z_name IN (
    'z_pm25_lag1h', 'z_pm25_lag6h', 'z_pm25_lag24h', 'z_pm25_roll24h', 'z_pm25_roll72h',
    'z_vent_vitesse_ms', 'z_vent_direction_deg', 'z_temperature_c', 'z_humidite_pct', 'z_pluie_mm',
    'z_nb_installations_5km', 'z_heure', 'z_jour_semaine', 'z_mois', 'z_is_weekend'
)
USING max(z)
