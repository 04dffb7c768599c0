-- uses: finite_history
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code_station ORDER BY datetime_debut, row_id) AS place
    FROM finite_history
    WHERE code_station IS NOT NULL AND datetime_debut IS NOT NULL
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
),
imputed AS (
    SELECT *, coalesce(filled, median(filled) OVER (PARTITION BY code_station, variable)) AS complete
    FROM interpolated
)
SELECT
    row_id,
    code_station,
    datetime_debut,
    max(complete) FILTER (variable = 'pm25_brute') AS pm25_brute,
    max(complete) FILTER (variable = 'vent_vitesse_ms') AS vent_vitesse_ms,
    max(complete) FILTER (variable = 'vent_direction_deg') AS vent_direction_deg,
    max(complete) FILTER (variable = 'temperature_c') AS temperature_c,
    max(complete) FILTER (variable = 'humidite_pct') AS humidite_pct,
    max(complete) FILTER (variable = 'pluie_mm') AS pluie_mm
FROM imputed
GROUP BY row_id, code_station, datetime_debut
