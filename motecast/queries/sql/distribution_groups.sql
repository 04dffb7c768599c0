-- uses: history_values
SELECT variable, -1 AS class, value FROM history_values WHERE variable = 'pm25_brute'
UNION ALL
SELECT variable, class, value
FROM history_values
WHERE variable IN ('vent_vitesse_ms', 'vent_direction_deg', 'temperature_c', 'humidite_pct') AND class IN (0, 1)
