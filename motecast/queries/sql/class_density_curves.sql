-- uses: group_density_curves
SELECT * FROM group_density_curves WHERE variable <> 'pm25_brute'
