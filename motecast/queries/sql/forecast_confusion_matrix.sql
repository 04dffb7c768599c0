-- uses: usable_forecasts
WITH cells AS (
    SELECT modele, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred
    FROM (SELECT DISTINCT modele FROM usable_forecasts)
)
SELECT modele, y_true, y_pred, count(tp) AS n_rows
FROM cells LEFT JOIN usable_forecasts USING (modele, y_true, y_pred)
GROUP BY modele, y_true, y_pred
