-- uses: placed_readings
SELECT code_station, datetime_debut, line_id, min(line_id) OVER same_reading AS first_line_id, pm25_brute
FROM placed_readings
WINDOW same_reading AS (PARTITION BY code_station, datetime_debut)
QUALIFY line_id = max(line_id) OVER same_reading
