-- uses: timed_values
PIVOT (
    SELECT
        (isodow(datetime_debut) - 1)::INTEGER AS jour_semaine,
        ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(datetime_debut)] AS day_name,
        strftime(datetime_debut, 'h%H') AS hour_name,
        pm25_brute
    FROM timed_values
)
ON hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING avg(pm25_brute)
