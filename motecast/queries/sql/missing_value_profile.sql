-- uses: finite_history
WITH flags AS (
    SELECT 'air_readings' AS table_name, * FROM (UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (latitude, longitude)) IS NULL,
            isfinite(COLUMNS(['latitude', 'longitude'])) IS NOT TRUE
        FROM air_readings
    ) ON COLUMNS(*))
    UNION ALL SELECT 'weather_hours', * FROM (UNPIVOT (
        SELECT
            COLUMNS(* EXCLUDE (lat, lon, alti, ff, dd, u, rr1)) IS NULL,
            isfinite(COLUMNS(['lat', 'lon', 'alti', 'ff', 'dd', 'u', 'rr1'])) IS NOT TRUE
        FROM weather_hours
    ) ON COLUMNS(*))
    UNION ALL SELECT 'station_hours', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM finite_history) ON COLUMNS(*))
)
SELECT
    table_name,
    name AS column_name,
    count(*) FILTER (value) AS missing,
    round_even(1000 * missing / count(*), 0) / 10 AS percent,
    (row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, name))::INTEGER AS rank
FROM flags
GROUP BY table_name, name
HAVING missing > 0
