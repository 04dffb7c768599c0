-- uses: placed_readings
SELECT *, date_trunc('hour', datetime_debut) AS hour_start FROM placed_readings WHERE pm25_brute IS NOT NULL
