-- uses: history_values
SELECT
    variable,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM unnest([
    'pm25_brute', 'vent_vitesse_ms', 'vent_direction_deg', 'temperature_c', 'humidite_pct', 'pluie_mm',
    'nb_installations_5km'
]) v(variable)
LEFT JOIN history_values USING (variable)
GROUP BY variable
