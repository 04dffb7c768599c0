-- uses: usable_forecasts
WITH classes AS (
    SELECT
        modele,
        class,
        count(*) FILTER (y_true = class AND y_pred = class) AS hits,
        count(*) FILTER (y_true = class) AS support,
        coalesce(hits / nullif(count(*) FILTER (y_pred = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM usable_forecasts)
    GROUP BY modele, class
)
SELECT modele, 'class_' || class AS line, p AS precision, r AS recall, f AS f1_score, support FROM classes
UNION ALL
SELECT modele, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY modele
UNION ALL
SELECT modele, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY modele
UNION ALL
SELECT modele, 'weighted_avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes
GROUP BY modele
