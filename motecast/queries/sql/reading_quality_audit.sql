-- uses: clean_readings
WITH judged AS (
    SELECT
        c.*,
        coalesce(trim(valeur_brute, ' '), '') = '' AS is_blank,
        max(datetime_debut) OVER (PARTITION BY code_station ORDER BY c.line_id) AS latest_so_far
    FROM clean_readings c JOIN air_readings USING (line_id)
)
SELECT
    code_station,
    count(*) AS n_rows,
    count(*) - count(datetime_debut) AS bad_times,
    count(*) FILTER (is_blank) AS missing_values,
    count(*) FILTER (pm25_brute IS NULL AND NOT is_blank AND NOT was_negative) AS unreadable_values,
    count(*) FILTER (was_negative) AS negative_values,
    count(pm25_brute) AS good_values,
    count(datetime_debut) - count(DISTINCT datetime_debut) AS repeated_rows,
    count(*) FILTER (datetime_debut < latest_so_far) AS late_rows
FROM judged
GROUP BY code_station
