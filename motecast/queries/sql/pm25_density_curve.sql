-- uses: group_density_curves
SELECT * EXCLUDE (variable, depasse_seuil_24h) FROM group_density_curves WHERE variable = 'pm25_brute'
