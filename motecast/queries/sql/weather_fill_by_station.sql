-- uses: readings_with_weather
SELECT
    code_station,
    code_station_meteo,
    count(*) AS n_rows,
    count(weather_line_id) AS matched_rows,
    round_even(1000 * count(temperature_c) / count(*), 0) / 1000 AS temperature_rate,
    round_even(1000 * count(vent_vitesse_ms) / count(*), 0) / 1000 AS wind_rate,
    round_even(1000 * count(humidite_pct) / count(*), 0) / 1000 AS humidity_rate,
    round_even(1000 * count(pluie_mm) / count(*), 0) / 1000 AS rain_rate
FROM readings_with_weather
WHERE code_station IS NOT NULL
GROUP BY code_station, code_station_meteo
