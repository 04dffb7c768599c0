-- uses: readings_with_density
SELECT
    CASE WHEN grouping(annee) = 1 THEN 'all' ELSE coalesce(annee::VARCHAR, 'unknown') END AS period,
    count(*) AS n_rows,
    count(nb_installations_5km) AS filled_rows,
    count(*) FILTER (nb_installations_5km > 0) AS rows_near_plants,
    round_even(1000 * count(nb_installations_5km) / nullif(count(*), 0), 0) / 10 AS fill_percent
FROM readings_with_density
GROUP BY ROLLUP (annee)
