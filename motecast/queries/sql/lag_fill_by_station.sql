-- uses: lag_and_rolling_features
SELECT
    code_station,
    count(*) AS n_rows,
    round_even(1000 * count(pm25_lag1h) / n_rows, 0) / 1000 AS pm25_lag1h_rate,
    round_even(1000 * count(pm25_lag6h) / n_rows, 0) / 1000 AS pm25_lag6h_rate,
    round_even(1000 * count(pm25_lag24h) / n_rows, 0) / 1000 AS pm25_lag24h_rate,
    round_even(1000 * count(pm25_roll24h) / n_rows, 0) / 1000 AS pm25_roll24h_rate,
    round_even(1000 * count(pm25_roll72h) / n_rows, 0) / 1000 AS pm25_roll72h_rate,
    round_even(1000 * count(pm25_lag1h + pm25_lag6h + pm25_lag24h + pm25_roll24h + pm25_roll72h) / n_rows, 0) / 1000
        AS all_lags_rate
FROM lag_and_rolling_features
GROUP BY code_station
