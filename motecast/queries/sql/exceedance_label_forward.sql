-- uses: placed_readings
SELECT
    line_id,
    code_station,
    datetime_debut,
    CASE WHEN lead(line_id, 24) OVER series IS NOT NULL
        THEN max(pm25_brute) OVER (series ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) END AS pm25_max_24h,
    (pm25_max_24h > 25)::INTEGER AS depasse_seuil_24h
FROM placed_readings
WINDOW series AS (PARTITION BY code_station ORDER BY datetime_debut, line_id)
