SELECT
    path,
    regexp_extract(path, '^([^/]*)/', 1) AS folder,
    string_split(path, '/')[-1] AS file_name,
    octet_length(content) AS bytes,
    bytes / 1000000 AS megabytes,
    count(*) OVER (PARTITION BY folder) AS folder_files
FROM landed_files
