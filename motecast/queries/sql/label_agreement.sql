-- uses: exceedance_label_forward exceedance_label_trailing
SELECT
    f.code_station,
    f.depasse_seuil_24h AS label_forward,
    t.depasse_seuil_24h AS label_as_coded,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY f.code_station) AS share
FROM exceedance_label_forward f JOIN exceedance_label_trailing t USING (line_id)
GROUP BY 1, 2, 3
