-- uses: finite_history
UNPIVOT (
    SELECT
        row_id, depasse_seuil_24h AS class, lat, lon, pm25_brute,
        vent_vitesse_ms, vent_direction_deg, temperature_c, humidite_pct, pluie_mm,
        nb_installations_5km::DOUBLE AS nb_installations_5km, depasse_seuil_24h::DOUBLE AS depasse_seuil_24h
    FROM finite_history
) ON COLUMNS(* EXCLUDE (row_id, class)) INTO NAME variable VALUE value
