-- uses: timed_values
WITH series AS (
    SELECT false AS pooled, code_station AS name, * FROM timed_values WHERE code_station IS NOT NULL
    UNION ALL SELECT true, '', * FROM timed_values
),
centred AS (
    SELECT
        pooled,
        name,
        row_number() OVER (whole ORDER BY datetime_debut, code_station NULLS LAST, row_id) AS place,
        count(*) OVER whole AS n,
        pm25_brute - avg(pm25_brute) OVER whole AS x
    FROM series
    WINDOW whole AS (PARTITION BY pooled, name)
    QUALIFY min(pm25_brute) OVER whole < max(pm25_brute) OVER whole
),
sums AS (
    SELECT a.pooled, a.name, lag::INTEGER AS lag, a.n, sum(a.x * b.x) AS products
    FROM (SELECT *, unnest(range(49)) AS lag FROM centred) a
    JOIN centred b ON b.pooled = a.pooled AND b.name = a.name AND b.place = a.place - lag
    GROUP BY ALL
),
ratios AS (
    SELECT pooled, name, lag, n, products / first_value(products) OVER (PARTITION BY pooled, name ORDER BY lag) AS acf
    FROM sums
)
SELECT
    *,
    if(lag = 0, 0, 1.96 * sqrt((1 + 2 * sum(if(lag = 0, 0, acf * acf)) OVER shorter) / n)) AS acf_band,
    if(lag = 0, 0, 1.96 / sqrt(n)) AS pacf_band
FROM ratios
WINDOW shorter AS (PARTITION BY pooled, name ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
