-- uses: series_partial_autocorrelation
SELECT lag, n, acf, acf_band, pacf, pacf_band FROM series_partial_autocorrelation WHERE pooled
