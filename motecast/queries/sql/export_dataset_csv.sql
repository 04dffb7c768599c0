-- uses: finite_history
SELECT * REPLACE (
    nullif(code_station, '') AS code_station,
    nullif(nom_station, '') AS nom_station,
    nullif(type_station, '') AS type_station
)
FROM finite_history
