"""Column lists and schemas shared by the weather and air-quality pipelines."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 hourly weather measures, in the order the archive service returns them.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "weather_code",
    "cloud_cover",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
]

# Measures whose missing value means "none fell" and is stored as 0.
ZERO_FILL_MEASURES = ["precipitation", "rain", "snowfall"]

# Inclusive plausibility bounds; a value outside becomes NULL (the row is kept).
# Temperatures have no bound.
RANGE_RULES = {
    "relative_humidity_2m": (0.0, 100.0),
    "cloud_cover": (0.0, 100.0),
    "wind_direction_10m": (0.0, 360.0),
    "wind_speed_10m": (0.0, 150.0),
    "wind_gusts_10m": (0.0, 200.0),
    "precipitation": (0.0, 1000.0),
    "rain": (0.0, 1000.0),
    "snowfall": (0.0, 1000.0),
    "surface_pressure": (500.0, 1200.0),
    "weather_code": (0.0, 99.0),
}

# Site registry columns (the location dimension has the same eight).
REGISTRY_COLUMNS = [
    "location_id",
    "city",
    "district",
    "state",
    "country",
    "latitude",
    "longitude",
    "timezone",
]
REGISTRY_TEXT_COLUMNS = ["city", "district", "state", "country", "timezone"]

# Maximum text lengths of the location dimension.
LOCATION_TEXT_LIMITS = {"city": 150, "district": 150, "state": 150, "country": 100, "timezone": 100}

SILVER_COLUMNS = REGISTRY_COLUMNS + ["timestamp"] + MEASURES + ["year"]

FACT_COLUMNS = [
    "weather_id",
    "location_id",
    "date_key",
    "time_key",
    "timestamp",
    "data_granularity",
] + MEASURES

SNAPSHOT_SILVER_COLUMNS = (
    ["run_ts"] + REGISTRY_COLUMNS + ["timestamp", "data_granularity"] + MEASURES
)

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(m, T.ArrayType(T.StringType())) for m in MEASURES]
)

# Air quality: the six pollutant concentrations, in message order.
POLLUTANTS = [
    "pm2_5",
    "pm10",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
]
EVENT_TIMES = ["timestamp_utc", "timestamp_ist", "api_timestamp_utc"]

# The 15 fields of one published event. Times stay text here and are typed in Bronze.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("timestamp_ist", T.StringType()),
        T.StructField("api_timestamp_utc", T.StringType()),
        T.StructField("us_aqi", T.DoubleType()),
    ]
    + [T.StructField(p, T.DoubleType()) for p in POLLUTANTS]
    + [T.StructField("source", T.StringType())]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
BRONZE_COLUMNS = EVENT_COLUMNS + ["ingestion_timestamp"]
SILVER_AQI_COLUMNS = (
    ["event_id", "city", "latitude", "longitude"]
    + EVENT_TIMES
    + ["us_aqi", "aqi_category"]
    + POLLUTANTS
    + ["source", "ingestion_timestamp"]
)
FACT_AQI_COLUMNS = (
    ["event_id", "location_key", "date_key", "source_key"]
    + EVENT_TIMES
    + ["us_aqi", "aqi_category"]
    + POLLUTANTS
    + ["ingestion_timestamp"]
)
# Message envelope columns kept beside Bronze rows so arrival order is known.
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "broker_ts"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
