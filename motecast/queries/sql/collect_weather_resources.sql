WITH entries AS (
    SELECT page_id, unnest(list) AS entry, generate_subscripts(list, 1) AS place
    FROM (SELECT page_id, CASE WHEN json_valid(body)
        THEN json_extract(body, '$.resources[*]') END AS list FROM weather_catalog)
),
resources AS (
    SELECT
        page_id,
        place,
        coalesce(entry ->> 'title', '') AS title,
        coalesce(entry ->> 'url', '') AS url,
        coalesce(entry ->> 'format', 'csv.gz') AS format,
        replace(title, ' ', '_') AS stem
    FROM entries
)
SELECT
    if(ends_with(stem, format), stem, stem || '.' || format) AS file_name,
    first(url ORDER BY page_id, place) AS url,
    count(*) AS listings,
    if('weather/' || file_name IN (SELECT path FROM landed_files), 'skip', 'fetch') AS action
FROM resources
WHERE regexp_matches(title || url, '_(75|77|78|9[1-5])_|HOR_(75|77|78|9[1-5])')
    AND regexp_matches(title || url, '202[1-5]')
GROUP BY file_name
