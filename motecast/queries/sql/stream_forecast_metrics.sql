-- uses: usable_forecasts
SELECT
    modele,
    date_trunc('month', datetime_debut)::DATE AS month_start,
    sum(f.tp)::BIGINT AS tp,
    sum(f.fp)::BIGINT AS fp,
    sum(f.fn)::BIGINT AS fn,
    sum(f.tn)::BIGINT AS tn,
    coalesce(sum(2 * f.tp) / nullif(sum(2 * f.tp + f.fp + f.fn), 0), 0) AS f1_score
FROM usable_forecasts f
WHERE datetime_debut IS NOT NULL
GROUP BY 1, 2
