-- uses: series_autocorrelation
SELECT name AS code_station, lag, n, acf, acf_band AS band FROM series_autocorrelation WHERE NOT pooled
