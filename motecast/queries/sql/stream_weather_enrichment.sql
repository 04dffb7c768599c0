-- uses: readings_with_weather
SELECT * EXCLUDE (distance_km) FROM readings_with_weather WHERE weather_line_id IS NOT NULL
