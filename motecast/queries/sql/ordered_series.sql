-- uses: finite_history
SELECT
    row_id,
    row_number() OVER (ORDER BY datetime_debut, code_station NULLS LAST, row_id) AS seq,
    datetime_debut,
    code_station,
    pm25_brute,
    pm25_brute > 25 AS above_threshold
FROM finite_history
WHERE datetime_debut IS NOT NULL
