-- uses: finite_history
SELECT * FROM finite_history WHERE datetime_debut IS NOT NULL AND pm25_brute IS NOT NULL
