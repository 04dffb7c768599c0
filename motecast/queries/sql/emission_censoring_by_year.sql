-- uses: particle_releases
SELECT
    annee,
    n_rows,
    count(polluant) AS pm_rows,
    count(DISTINCT identifiant) AS pm_plants,
    count(*) FILTER (trim(quantite, ' ') = '< seuil') AS censored_rows,
    count(emission_kg) AS quantified_rows,
    count(*) FILTER (NOT is_placed) AS unplaced_rows,
    coalesce(sum(emission_kg), 0) AS pm_kg
FROM (SELECT annee, count(*) AS n_rows FROM located_releases GROUP BY annee)
LEFT JOIN particle_releases USING (annee)
GROUP BY annee, n_rows
