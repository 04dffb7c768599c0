-- uses: group_histograms
SELECT * EXCLUDE (variable, depasse_seuil_24h) FROM group_histograms WHERE variable = 'pm25_brute'
