-- uses: measured_readings
WITH gaps AS (
    SELECT
        code_station,
        hour_start + INTERVAL 1 HOUR AS gap_start,
        lead(hour_start) OVER (PARTITION BY code_station ORDER BY hour_start) - INTERVAL 1 HOUR AS gap_end
    FROM (SELECT DISTINCT code_station, hour_start FROM measured_readings)
    QUALIFY gap_end >= gap_start
)
SELECT g.*, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours, count(line_id) AS blank_rows
FROM gaps g
LEFT JOIN placed_readings r
    ON r.code_station = g.code_station AND date_trunc('hour', datetime_debut) BETWEEN gap_start AND gap_end
GROUP BY ALL
