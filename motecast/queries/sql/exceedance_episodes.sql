-- uses: measured_readings
WITH exceeding AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY code_station ORDER BY hour_start)) AS run
    FROM measured_readings
    WHERE pm25_brute > 25
)
SELECT
    code_station,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(DISTINCT hour_start) AS n_hours,
    max(pm25_brute) AS peak,
    first(datetime_debut ORDER BY pm25_brute DESC, datetime_debut) AS peak_time
FROM exceeding
GROUP BY code_station, run
