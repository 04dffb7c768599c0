-- uses: clean_readings
SELECT
    line_id,
    datetime_debut,
    hour(datetime_debut)::INTEGER AS heure,
    (isodow(datetime_debut) - 1)::INTEGER AS jour_semaine,
    month(datetime_debut)::INTEGER AS mois,
    year(datetime_debut)::INTEGER AS annee,
    (isodow(datetime_debut) >= 6)::INTEGER AS is_weekend,
    CASE
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '03-21' AND '06-20' THEN 'printemps'
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '06-21' AND '09-22' THEN 'ete'
        WHEN strftime(datetime_debut, '%m-%d') BETWEEN '09-23' AND '12-20' THEN 'automne'
        WHEN datetime_debut IS NOT NULL THEN 'hiver'
    END AS saison
FROM clean_readings
