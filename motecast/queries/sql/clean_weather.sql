WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(t AS DOUBLE) / 10 END AS t,
        CASE WHEN regexp_full_match(pres, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(pres AS DOUBLE) / 10 END AS pres
    )
    FROM weather_hours
)
SELECT
    line_id,
    num_poste AS code_station_meteo,
    nom_usuel AS nom_station_meteo,
    CASE WHEN regexp_full_match(aaaammjjhh, '\d{10}') THEN try_strptime(aaaammjjhh, '%Y%m%d%H') END AS datetime_meteo,
    CASE WHEN isfinite(lat) THEN lat END AS lat_meteo,
    CASE WHEN isfinite(lon) THEN lon END AS lon_meteo,
    CASE WHEN isfinite(alti) THEN alti END AS altitude,
    CASE WHEN isfinite(ff) THEN ff END AS vent_vitesse_ms,
    CASE WHEN isfinite(dd) THEN dd END AS vent_direction_deg,
    CASE WHEN isfinite(t) THEN t END AS temperature_c,
    CASE WHEN isfinite(u) THEN u END AS humidite_pct,
    CASE WHEN isfinite(rr1) THEN rr1 END AS pluie_mm,
    CASE WHEN isfinite(pres) THEN pres END AS pression_hpa
FROM parsed
