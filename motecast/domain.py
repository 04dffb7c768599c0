"""Constants shared by all jobs: column names, region, study period and alert threshold."""

# PM2.5 alert threshold in µg/m³, and forecast horizon in hourly steps.
THRESHOLD = 25.0
HORIZON = 24

# Station code prefix and department codes for the study region (Île-de-France).
REGION_PREFIX = "FR04"
DEPARTMENTS = ("75", "77", "78", "91", "92", "93", "94", "95")

# Years with measurements, and years for which the industrial register is published.
STUDY_YEARS = (2021, 2022, 2023, 2024, 2025)
REGISTER_YEARS = (2021, 2022, 2023, 2024)

STATION = "code_station"
STATION_NAME = "nom_station"
WEATHER_STATION = "code_station_meteo"
TIME = "datetime_debut"
PM25 = "pm25_brute"
PLANT_COUNT = "nb_installations_5km"
LABEL = "depasse_seuil_24h"
MODEL = "modele"

# Model input columns, in feature vector order.
LAG_FEATURES = (
    "pm25_lag1h",
    "pm25_lag6h",
    "pm25_lag24h",
    "pm25_roll24h",
    "pm25_roll72h",
)
WEATHER = (
    "vent_vitesse_ms",
    "vent_direction_deg",
    "temperature_c",
    "humidite_pct",
    "pluie_mm",
)
CALENDAR_FEATURES = ("heure", "jour_semaine", "mois", "is_weekend")
FEATURES = (*LAG_FEATURES, *WEATHER, PLANT_COUNT, *CALENDAR_FEATURES)
