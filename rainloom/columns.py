"""Column names shared by all tables."""

STATION = "station_code"
TIME = "ts"
SPLIT = "split"
TRAIN = "train"
TEST = "test"

# Rain indicators for the current hour and the next hour.
RAIN = "rain"
RAIN_NEXT = "rain_next"

# The measures that features are derived from.
CORE_MEASURES = (
    "precipitation",
    "pressure",
    "solar_radiation",
    "temperature",
    "dew_point",
    "humidity",
    "wind_direction",
    "wind_gust",
    "wind_speed",
)

# All measures a station reports: the core measures, plus the past hour's minimum and maximum for four of them.
MEASURES = (
    "precipitation",
    "pressure",
    "pressure_max",
    "pressure_min",
    "solar_radiation",
    "temperature",
    "dew_point",
    "temperature_max",
    "temperature_min",
    "dew_point_max",
    "dew_point_min",
    "humidity_max",
    "humidity_min",
    "humidity",
    "wind_direction",
    "wind_gust",
    "wind_speed",
)

# The measures that come with a reported minimum and maximum.
BRACKETED_MEASURES = ("temperature", "humidity", "pressure", "dew_point")

PLACE_NAMES = ("region_code", "state_code", "station_name")
COORDINATES = ("latitude", "longitude", "height")
NUMERIC_COLUMNS = MEASURES + COORDINATES
REPORTED_COLUMNS = MEASURES + PLACE_NAMES + COORDINATES
