-- uses: placed_readings
SELECT
    *,
    lag(pm25_brute, 1) OVER series AS pm25_lag1h,
    lag(pm25_brute, 6) OVER series AS pm25_lag6h,
    lag(pm25_brute, 24) OVER series AS pm25_lag24h,
    CASE WHEN count(pm25_brute) OVER last24 >= 12 THEN avg(pm25_brute) OVER last24 END AS pm25_roll24h,
    CASE WHEN count(pm25_brute) OVER last72 >= 36 THEN avg(pm25_brute) OVER last72 END AS pm25_roll72h
FROM placed_readings
WINDOW
    series AS (PARTITION BY code_station ORDER BY datetime_debut, line_id),
    last24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    last72 AS (series ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING)
