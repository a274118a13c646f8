"""Table layouts and the rental preset.

The delivered CSV files of a rental system carry seventeen data columns in a
fixed order. The constants below are the layout every delivery is checked
against, the physical-unit factors of the scaled weather columns, and the code
dictionaries that turn integer codes into readable labels.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen data columns of a delivered file, in delivery order.
DATA_COLUMNS = [
    "instant", "dteday", "season", "yr", "mnth", "hr",
    "holiday", "weekday", "workingday", "weathersit",
    "temp", "atemp", "hum", "windspeed",
    "casual", "registered", "cnt",
]

# The exact header line a delivery must start with (case, order and count matter).
EXPECTED_HEADER = ",".join(DATA_COLUMNS)

# Integer code columns; a kept row with a null in any of them is quarantined.
CODE_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]

# Accepted calendar years of a delivery, inclusive.
YEAR_BOUNDS = (2011, 2012)

# Scale factors from the delivered 0-1 values to physical units:
# temperature x 41 degC, perceived temperature x 50 degC, humidity x 100 %, wind x 67 km/h.
MEASURE_FACTORS = {
    "temp_celsius": ("temp", 41),
    "atemp_celsius": ("atemp", 50),
    "humidity_pct": ("hum", 100),
    "windspeed_kmh": ("windspeed", 67),
}
MEASURES = list(MEASURE_FACTORS)

# Peak hours are 7-9 and 17-19 inclusive, on every day of the week.
PEAK_HOUR_RANGES = [(7, 9), (17, 19)]
# Weekday codes of the weekend: 0 is Sunday, 6 is Saturday.
WEEKEND_CODES = [0, 6]

# Code dictionaries; codes outside them give a null label.
SEASON_LABELS = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}
WEATHER_LABELS = {
    1: "Clear/Partly Cloudy",
    2: "Mist/Cloudy",
    3: "Light Rain/Snow",
    4: "Heavy Rain/Snow",
}
DAY_LABELS = {
    0: "Sunday", 1: "Monday", 2: "Tuesday", 3: "Wednesday",
    4: "Thursday", 5: "Friday", 6: "Saturday",
}
MONTH_LABELS = {
    1: "January", 2: "February", 3: "March", 4: "April", 5: "May", 6: "June",
    7: "July", 8: "August", 9: "September", 10: "October", 11: "November", 12: "December",
}

# De-duplication key of an hourly row and the delivery order that decides which row is first.
DEDUPE_KEY = ["station_id", "dteday", "hr"]
DELIVERY_ORDER = ["received_at", "file_id", "line_no"]

HOURLY_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("instant", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("dteday", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("mnth", T.IntegerType()),
    T.StructField("hr", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("workingday", T.IntegerType()),
    T.StructField("weathersit", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("atemp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("casual", T.LongType()),
    T.StructField("registered", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Schema of one delivered CSV file: the seventeen data columns, dteday kept as text.
DELIVERY_CSV_SCHEMA = T.StructType(
    [f for f in HOURLY_COUNTS_SCHEMA.fields if f.name in DATA_COLUMNS]
)

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("delivery_kind", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("header_line", T.StringType()),
    T.StructField("byte_size", T.LongType()),
])

# Columns of validated and de-duplicated rows: hourly_counts with dteday as a date.
VALIDATED_SCHEMA = T.StructType([
    T.StructField(f.name, T.DateType() if f.name == "dteday" else f.dataType)
    for f in HOURLY_COUNTS_SCHEMA.fields
])
VALIDATED_COLUMNS = [f.name for f in VALIDATED_SCHEMA.fields]

# Columns of the full (enriched) hourly table, in stored order.
FULL_COLUMNS = [
    "system_id", "station_id", "instant", "dteday", "season", "yr", "mnth", "hr",
    "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
    "casual", "registered", "cnt", "temp_celsius", "atemp_celsius", "humidity_pct",
    "windspeed_kmh", "is_peak_hour", "is_weekend", "season_name", "weather_desc",
    "day_name", "month_name", "year", "week",
]

_FULL_EXTRA_TYPES = {
    "temp_celsius": T.DoubleType(), "atemp_celsius": T.DoubleType(),
    "humidity_pct": T.DoubleType(), "windspeed_kmh": T.DoubleType(),
    "is_peak_hour": T.BooleanType(), "is_weekend": T.BooleanType(),
    "season_name": T.StringType(), "weather_desc": T.StringType(),
    "day_name": T.StringType(), "month_name": T.StringType(),
    "year": T.IntegerType(), "week": T.IntegerType(),
}
_VALIDATED_TYPES = {f.name: f.dataType for f in VALIDATED_SCHEMA.fields}

FULL_SCHEMA = T.StructType([
    T.StructField(c, _VALIDATED_TYPES.get(c) or _FULL_EXTRA_TYPES[c]) for c in FULL_COLUMNS
])

DAILY_COLUMNS = [
    "system_id", "date", "total_rentals", "casual_users", "registered_users",
    "avg_temp_celsius", "avg_humidity_pct", "avg_windspeed_kmh",
    "most_common_weather", "peak_hours_count", "is_weekend",
]

WEEKLY_COLUMNS = [
    "system_id", "year", "week", "total_rentals", "casual_users", "registered_users",
    "avg_temp_celsius", "avg_humidity_pct", "avg_windspeed_kmh", "week_start", "week_end",
]
