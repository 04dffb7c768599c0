-- uses: measured_readings
WITH hours AS (
    SELECT code_station, hour_start, count(*) AS n_readings, avg(pm25_brute) AS pm25_hour, max(pm25_brute) AS peak
    FROM measured_readings
    GROUP BY ALL
)
SELECT
    * EXCLUDE (peak),
    max(pm25_hour) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS pm25_lag1h,
    max(pm25_hour) OVER (series RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR PRECEDING) AS pm25_lag6h,
    max(pm25_hour) OVER (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS pm25_lag24h,
    CASE WHEN count(*) OVER last24 >= 12 THEN avg(pm25_hour) OVER last24 END AS pm25_roll24h,
    CASE WHEN count(*) OVER last72 >= 36 THEN avg(pm25_hour) OVER last72 END AS pm25_roll72h,
    (max(peak) OVER next24 > 25)::INTEGER AS depasse_seuil_24h
FROM hours
WINDOW
    series AS (PARTITION BY code_station ORDER BY hour_start),
    last24 AS (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    last72 AS (series RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    next24 AS (series RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 24 HOUR FOLLOWING)
