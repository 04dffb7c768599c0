-- uses: series_autocorrelation
WITH RECURSIVE orders (pooled, name, r, lag, weights, error, pacf) AS (
    SELECT pooled, name, list(acf ORDER BY lag), 0, []::DOUBLE[], 1::DOUBLE, 1::DOUBLE
    FROM series_autocorrelation
    WHERE n >= 98
    GROUP BY pooled, name
    UNION ALL
    SELECT
        pooled, name, r, lag + 1,
        list_append([weights[j] - step * weights[lag + 1 - j] FOR j IN range(1, lag + 1)], step),
        error * (1 - step * step),
        step
    FROM (
        SELECT
            *,
            (r[lag + 2] - coalesce(list_sum([weights[j] * r[lag + 2 - j] FOR j IN range(1, lag + 1)]), 0)) / error
                AS step
        FROM orders
        WHERE lag < 48
    )
)
SELECT a.*, pacf FROM series_autocorrelation a JOIN orders USING (pooled, name, lag)
