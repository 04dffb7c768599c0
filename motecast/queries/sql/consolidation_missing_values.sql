-- uses: staged_series_values industrial_density calendar_features
WITH staged AS (
    SELECT
        *,
        CASE stage_no WHEN 1 THEN value WHEN 2 THEN filled ELSE complete END AS shown,
        CASE WHEN stage_no < 4 THEN value ELSE complete END AS lagged
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_no FROM staged_series_values)
),
featured AS (
    SELECT
        stage_no, peak, datetime_debut, code_station, nom_station, type_station, lat, lon, distance_km,
        coalesce(nb_installations_5km, CASE WHEN stage_no >= 4 THEN 0 END) AS nb_installations_5km,
        heure, jour_semaine, mois, annee, is_weekend, saison,
        lag(lagged, 1) OVER series AS pm25_lag1h,
        lag(lagged, 6) OVER series AS pm25_lag6h,
        lag(lagged, 24) OVER series AS pm25_lag24h,
        CASE WHEN count(lagged) OVER last24 >= 12 THEN 1 END AS pm25_roll24h,
        CASE WHEN count(lagged) OVER last72 >= 36 THEN 1 END AS pm25_roll72h,
        peak AS depasse_seuil_24h
    FROM staged
    JOIN (SELECT line_id, nom_station, type_station, lat, lon FROM clean_readings) USING (line_id)
    JOIN (SELECT line_id, heure, jour_semaine, mois, annee, is_weekend, saison FROM calendar_features) USING (line_id)
    LEFT JOIN industrial_density USING (code_station, annee)
    WHERE variable = 'pm25_brute'
    WINDOW
        series AS (PARTITION BY stage_no, code_station ORDER BY place),
        last24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
        last72 AS (series ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING)
),
cells AS (
    SELECT stage_no, peak, variable AS column_name, shown IS NULL AS is_missing FROM staged
    UNION ALL
    FROM (SELECT stage_no, peak, COLUMNS(* EXCLUDE (stage_no, peak)) IS NULL FROM featured)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (stage_no, peak))))
)
SELECT
    stage_no,
    ['unfilled', 'interpolated', 'median_filled', 'lags_rebuilt', 'final'][stage_no] AS stage,
    column_name,
    count(*) FILTER (stage_no < 5 OR peak IS NOT NULL) AS n_rows,
    count(*) FILTER (is_missing AND (stage_no < 5 OR peak IS NOT NULL)) AS missing,
    round_even(1000 * missing / nullif(n_rows, 0), 0) / 10 AS percent
FROM cells
GROUP BY stage_no, column_name
