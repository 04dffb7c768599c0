-- uses: placed_readings
WITH series_values AS (
    SELECT *, pm25_brute AS value, row_number() OVER (PARTITION BY code_station ORDER BY datetime_debut, line_id)
        AS place
    FROM placed_readings
),
anchored AS (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER onward AS previous,
        last_value(value IGNORE NULLS) OVER backward AS following,
        place - max(CASE WHEN value IS NOT NULL THEN place END) OVER onward AS back,
        min(CASE WHEN value IS NOT NULL THEN place END) OVER backward - place AS ahead
    FROM series_values
    WINDOW
        onward AS (PARTITION BY code_station ORDER BY place),
        backward AS (PARTITION BY code_station ORDER BY place DESC)
),
interpolated AS (
    SELECT
        *,
        CASE
            WHEN value IS NOT NULL THEN value
            WHEN back <= 6 OR ahead <= 6
                THEN coalesce(previous + (following - previous) * back / (back + ahead), previous, following)
        END AS filled
    FROM anchored
)
SELECT line_id, code_station, datetime_debut, pm25_brute, filled AS pm25_filled FROM interpolated
