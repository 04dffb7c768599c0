-- uses: model_matrix
WITH marked AS (
    SELECT
        row_id, datetime_debut, code_station, depasse_seuil_24h,
        if(row_number() OVER (ORDER BY datetime_debut, code_station, row_id) <= 4 * count(*) OVER () // 5,
            'train', 'test') AS split
    FROM model_matrix
)
SELECT
    *,
    CASE WHEN split = 'train' THEN
        count(*) OVER same_split / (count(DISTINCT depasse_seuil_24h) OVER same_split * count(*) OVER same_class)
    END AS weight
FROM marked
WINDOW same_split AS (PARTITION BY split), same_class AS (PARTITION BY split, depasse_seuil_24h)
