-- uses: located_releases
SELECT * EXCLUDE (quantite) FROM located_releases
