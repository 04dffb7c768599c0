-- uses: box_stats_by_station
SELECT
    row_id,
    nom_station,
    datetime_debut,
    pm25_brute,
    if(pm25_brute < q1, 'low', 'high') AS side,
    if(pm25_brute < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM finite_history JOIN box_stats_by_station USING (nom_station)
WHERE greatest(q1 - pm25_brute, pm25_brute - q3) > 1.5 * (q3 - q1) + 1e-9
