-- uses: located_releases
SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_placed
FROM located_releases
WHERE polluant ILIKE '%pm%' OR polluant ILIKE '%poussi%' OR polluant ILIKE '%particule%'
