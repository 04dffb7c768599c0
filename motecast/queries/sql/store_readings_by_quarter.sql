-- uses: stream_ingest_readings
SELECT
    annee,
    trimestre,
    annee || ['0101', '0401', '0701', '1001'][trimestre]
        || '_' || annee || ['0331', '0630', '0930', '1231'][trimestre] AS period_name,
    count(*) AS n_rows,
    count(DISTINCT code_station) AS stations,
    min(datetime_debut) AS first_time,
    max(datetime_debut) AS last_time
FROM stream_ingest_readings
WHERE annee BETWEEN 2021 AND 2025
GROUP BY annee, trimestre
