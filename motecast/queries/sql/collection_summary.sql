-- uses: file_inventory
SELECT
    source,
    count(path) AS files,
    coalesce(sum(i.bytes), 0)::BIGINT AS bytes,
    round_even(coalesce(sum(i.bytes), 0) / 100000, 0) / 10 AS megabytes,
    files > 0 AS ok
FROM (VALUES ('air'), ('weather'), ('register')) s(source)
LEFT JOIN file_inventory i ON folder = source
GROUP BY source
