-- uses: spearman_matrix
SELECT variable, value AS x, pm25_brute, count(*) AS n_rows, r AS spearman_r
FROM history_values
JOIN finite_history USING (row_id)
JOIN spearman_matrix ON var_x = variable AND var_y = 'pm25_brute'
WHERE pm25_brute IS NOT NULL AND variable <> 'pm25_brute'
GROUP BY ALL
