-- uses: lag_and_rolling_features
SELECT code_station, * EXCLUDE (code_station)
FROM lag_and_rolling_features
QUALIFY row_number() OVER (PARTITION BY code_station ORDER BY datetime_debut DESC, line_id DESC) = 1
