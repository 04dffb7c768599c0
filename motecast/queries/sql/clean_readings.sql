WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(replace(valeur_brute, ',', '.'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(replace(valeur_brute, ',', '.') AS DOUBLE) END AS number
    FROM air_readings
)
SELECT
    line_id,
    CASE WHEN regexp_full_match(date_de_debut, '\d{4}.\d\d.\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(date_de_debut, ['%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S']) END AS datetime_debut,
    code_site AS code_station,
    nom_site AS nom_station,
    type_d_implantation AS type_station,
    CASE WHEN isfinite(number) AND number >= 0 THEN number END AS pm25_brute,
    coalesce(isfinite(number) AND number < 0, false) AS was_negative,
    CASE WHEN isfinite(latitude) THEN latitude END AS lat,
    CASE WHEN isfinite(longitude) THEN longitude END AS lon
FROM parsed
