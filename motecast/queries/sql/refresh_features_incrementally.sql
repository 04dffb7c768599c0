-- uses: lag_and_rolling_features exceedance_label_forward
SELECT f.*, depasse_seuil_24h FROM lag_and_rolling_features f JOIN exceedance_label_forward USING (line_id)
