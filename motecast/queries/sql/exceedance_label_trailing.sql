-- uses: placed_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code_station ORDER BY datetime_debut, line_id) AS place
    FROM placed_readings
)
SELECT
    line_id,
    code_station,
    datetime_debut,
    max(CASE WHEN place > 1 THEN pm25_brute END)
        OVER (PARTITION BY code_station ORDER BY place ROWS BETWEEN 22 PRECEDING AND 1 FOLLOWING) AS pm25_max_24h,
    (pm25_max_24h > 25)::INTEGER AS depasse_seuil_24h
FROM numbered
