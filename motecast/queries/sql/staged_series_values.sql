-- uses: readings_with_weather
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY code_station ORDER BY datetime_debut, line_id, weather_line_id) AS place
    FROM readings_with_weather
    WHERE code_station IS NOT NULL AND datetime_debut IS NOT NULL
),
numbered AS (
    SELECT
        *,
        max(CASE WHEN place > 1 THEN pm25_brute END)
            OVER (PARTITION BY code_station ORDER BY place ROWS BETWEEN 22 PRECEDING AND 1 FOLLOWING) AS peak
    FROM placed
),
series_values AS (
    FROM numbered UNPIVOT INCLUDE NULLS (
        value FOR variable IN (pm25_brute, vent_vitesse_ms, vent_direction_deg, temperature_c, humidite_pct, pluie_mm)
    )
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
        onward AS (PARTITION BY code_station, variable ORDER BY place),
        backward AS (PARTITION BY code_station, variable ORDER BY place DESC)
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
SELECT *, coalesce(filled, median(filled) OVER (PARTITION BY code_station, variable)) AS complete
FROM interpolated
