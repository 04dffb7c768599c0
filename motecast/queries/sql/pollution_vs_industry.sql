-- uses: readings_with_density
WITH points AS (
    SELECT code_station, annee, nb_installations_5km AS plants, avg(pm25_brute) AS level
    FROM readings_with_density
    WHERE pm25_brute IS NOT NULL AND nb_installations_5km IS NOT NULL
    GROUP BY ALL
)
SELECT
    annee,
    count(*) AS stations,
    count(*) FILTER (plants > 0) AS stations_near_plants,
    avg(level) FILTER (plants > 0) AS mean_near_plants,
    avg(level) FILTER (plants = 0) AS mean_elsewhere,
    CASE WHEN isfinite(corr(level, plants)) THEN corr(level, plants) END AS pearson_r
FROM points
GROUP BY annee
