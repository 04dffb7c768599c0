-- uses: usable_forecasts
SELECT
    modele,
    nom_station,
    count(*) AS nb_obs,
    coalesce(sum(tp) / nullif(sum(tp + fp), 0), 0) AS precision,
    coalesce(sum(tp) / nullif(sum(tp + fn), 0), 0) AS recall,
    coalesce(sum(2 * tp) / nullif(sum(2 * tp + fp + fn), 0), 0) AS f1_score,
    row_number() OVER (PARTITION BY modele ORDER BY f1_score DESC, nom_station) AS rank,
    rank <= 5 AS top_five
FROM usable_forecasts
WHERE nom_station IS NOT NULL
GROUP BY modele, nom_station
HAVING count(DISTINCT y_true) = 2
