-- uses: group_histograms
SELECT * FROM group_histograms WHERE variable <> 'pm25_brute'
