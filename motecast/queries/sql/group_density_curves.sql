-- uses: distribution_groups
WITH scales AS (
    SELECT
        variable, class, count(*) AS n, stddev_samp(value) * count(*) ** -0.2 AS h,
        min(value) AS low, max(value) - min(value) AS spread
    FROM distribution_groups
    GROUP BY variable, class
    HAVING spread > 0
),
points AS (
    SELECT *, low - spread / 2 + point * 2 * spread / 999 AS x FROM (SELECT *, unnest(range(1000)) AS point FROM scales)
),
curves AS (
    SELECT variable, class, point, x,
        sum(repeats * exp(-0.5 * ((x - value) / h) ** 2) / (n * h * sqrt(2 * pi()))) AS exact
    FROM points
    JOIN (SELECT *, count(*) AS repeats FROM distribution_groups GROUP BY ALL) USING (variable, class)
    GROUP BY variable, class, point, x
)
SELECT variable, class AS depasse_seuil_24h, point::INTEGER AS point, x, if(exact < 1e-12, 0, exact) AS density
FROM curves
