"""Fixed vocabularies and column lists used by the accident and connection jobs."""

from __future__ import annotations

# Wind-direction recode, applied case-sensitively before the wind flags.
WIND_RECODE = {
    "NNE": "North",
    "NNW": "North",
    "ENE": "East",
    "ESE": "East",
    "SSE": "South",
    "SSW": "South",
    "WNW": "West",
    "WSW": "West",
    "VAR": "Variable",
}

# Wind flags: each flag is set when the recoded direction contains its name, ignoring case.
WIND_FLAGS = ["North", "East", "South", "West", "Variable", "Calm"]

# Weather flags and their keywords; a flag is set when the condition text
# contains any keyword anywhere, ignoring case.
WEATHER_KEYWORDS = {
    "Clear": ["clear", "fair"],
    "Cloudy": ["cloud", "overcast"],
    "Raining": ["rain"],
    "Heavy_Rain": ["heavy rain", "storm"],
    "Snowing": ["snow", "sleet", "ice"],
    "Heavy_Snow": ["heavy snow", "heavy sleet", "heavy ice pellets", "snow showers", "squalls"],
    "Fog": ["fog"],
}

# Separators of the weather-condition vocabulary (Java regular expression):
# "!", then "/", "and" or "with" with one white-space character on each side,
# then "Partly", "Mostly", "Blowing" or "Freezing" followed by one.
WEATHER_TOKEN_SEPARATORS = r"!|\s/\s|\sand\s|\swith\s|Partly\s|Mostly\s|Blowing\s|Freezing\s"

# Days before the first of each month in a fixed 365-day calendar, January to December.
MONTH_OFFSETS = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]

# Severity level to the class name the forest job predicts.
SEVERITY_CLASSES = {1: "Moderate", 2: "Moderate", 3: "Major", 4: "Severe"}

# Severity class name to the forest label code; anything else gets OTHER_CLASS_CODE.
CLASS_CODES = {"Minor": 0.0, "Moderate": 1.0, "Major": 2.0}
OTHER_CLASS_CODE = 3.0

# Weather measures filled from the airport-and-month means.
WEATHER_MEASURES = [
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
]

# Road-feature booleans that become 0.0/1.0 doubles.
ROAD_FLAGS = [
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
]

# Road flags kept in the severity training table.
KEPT_ROAD_FLAGS = ["crossing", "junction", "station", "stop", "traffic_signal"]

# Day/night columns that become integer night flags.
TWILIGHT_COLUMNS = ["sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight"]

# Categorical columns profiled before encoding.
CATEGORY_COLUMNS = ["side", *TWILIGHT_COLUMNS, "wind_direction", "weather_condition"]

CALENDAR_COLUMNS = ["Year", "Month", "Weekday", "Day", "Hour"]

# Columns of the numeric severity training table, features then the class.
SEVERITY_FEATURES = [
    "distance_mi",
    "zipcode",
    *WEATHER_MEASURES,
    *KEPT_ROAD_FLAGS,
    *TWILIGHT_COLUMNS,
    "side",
    *CALENDAR_COLUMNS,
    *WIND_FLAGS,
    *WEATHER_KEYWORDS.keys(),
]

# Connection lines: 41 numeric slots, then the class; this class is the negative label.
CONNECTION_FEATURES = 41
NORMAL_CLASS = "normal"

# Defaults of the classifier jobs.
TREE_MAX_CATEGORIES = 15
FOREST_MAX_CATEGORIES = 20
TRAIN_SHARE = 0.7
DEFAULT_SEED = 42
REPEAT_SEEDS = list(range(1, 11))
