-- uses: usable_forecasts
SELECT
    modele,
    count(*) AS nb_obs,
    coalesce(sum(tp) / nullif(sum(tp + fp), 0), 0) AS precision,
    coalesce(sum(tp) / nullif(sum(tp + fn), 0), 0) AS recall,
    coalesce(sum(2 * tp) / nullif(sum(2 * tp + fp + fn), 0), 0) AS f1_score,
    (row_number() OVER (ORDER BY f1_score DESC, modele))::INTEGER AS rank
FROM usable_forecasts
GROUP BY modele
