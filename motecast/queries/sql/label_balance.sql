WITH classes AS (
    SELECT class, count(row_id) AS n_rows
    FROM (VALUES (0), (1), (NULL)) c(class)
    LEFT JOIN station_hours ON class IS NOT DISTINCT FROM CASE WHEN depasse_seuil_24h IN (0, 1)
        THEN depasse_seuil_24h END
    GROUP BY class
)
SELECT
    class AS depasse_seuil_24h,
    n_rows,
    round_even(1000 * n_rows / nullif(sum(n_rows) OVER (), 0), 0) / 10 AS percent,
    CASE WHEN class IS NOT NULL
        THEN n_rows / nullif(sum(n_rows) OVER (PARTITION BY class IS NULL), 0) END AS labelled_share
FROM classes
