SELECT
    e.*,
    CASE WHEN regexp_full_match(quantite, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(quantite
        AS DOUBLE))
        THEN try_cast(quantite AS DOUBLE) END AS emission_kg,
    CASE WHEN isfinite(coordonnees_x) THEN coordonnees_x END AS lon,
    CASE WHEN isfinite(coordonnees_y) THEN coordonnees_y END AS lat,
    code_epsg
FROM plant_emissions e
LEFT JOIN (
    SELECT * FROM plant_sites WHERE trim(code_departement, ' ') IN ('75', '77', '78', '91', '92', '93', '94', '95')
) s ON e.identifiant = s.identifiant AND e.annee = s.annee
WHERE trim(e.code_departement, ' ') IN ('75', '77', '78', '91', '92', '93', '94', '95') AND upper(milieu) LIKE '%AIR%'
