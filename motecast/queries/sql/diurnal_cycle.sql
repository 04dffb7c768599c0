-- uses: timed_values
SELECT
    hour(datetime_debut)::INTEGER AS heure,
    avg(pm25_brute) AS mean,
    count(*) AS n,
    heure IN (7, 8, 9, 17, 18, 19) AS is_rush_hour
FROM timed_values
GROUP BY heure
