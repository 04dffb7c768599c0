-- uses: finite_history
WITH labelled AS (
    SELECT *, CASE WHEN depasse_seuil_24h IN (0, 1) THEN depasse_seuil_24h END AS class
    FROM finite_history
    WHERE nom_station IS NOT NULL
)
SELECT
    nom_station,
    avg(pm25_brute) AS mean,
    stddev_samp(pm25_brute) AS std,
    count(datetime_debut) AS nb_obs,
    avg(class) AS exceedance_rate,
    round_even(100 * sum(class) / count(class), 0)::INTEGER AS exceedance_pct,
    coalesce(exceedance_pct > 20, false) AS highlighted,
    row_number() OVER (ORDER BY round_even(round(100 * mean, 7), 0) DESC NULLS LAST, nom_station) AS rank
FROM labelled
GROUP BY nom_station
