-- uses: air_stations particle_releases
WITH distances AS (
    SELECT
        code_station, annee, identifiant, emission_kg,
        2 * 6371.0 * asin(sqrt(
            sin(radians(p.lat - s.lat) / 2) ** 2
            + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - s.lon) / 2) ** 2
        )) AS km
    FROM air_stations s
    JOIN particle_releases p ON p.lat BETWEEN s.lat - 0.1 AND s.lat + 0.1
    WHERE is_placed AND abs(s.lat) <= 90 AND abs(s.lon) <= 180
)
SELECT
    code_station, annee, identifiant,
    min(km) AS distance_km, count(*) AS emission_rows, coalesce(sum(emission_kg), 0) AS emission_kg
FROM distances
WHERE km <= 5
GROUP BY code_station, annee, identifiant
