-- uses: measured_readings
SELECT
    code_station,
    datetime_debut::DATE AS day,
    count(*) AS n_readings,
    avg(pm25_brute) AS mean_pm25,
    max(pm25_brute) AS max_pm25,
    count(*) FILTER (pm25_brute > 25) AS readings_above,
    min(datetime_debut) FILTER (pm25_brute > 25) AS first_exceedance
FROM measured_readings
GROUP BY 1, 2
