-- uses: series_partial_autocorrelation
SELECT name AS code_station, lag, n, pacf, pacf_band AS band FROM series_partial_autocorrelation WHERE NOT pooled
