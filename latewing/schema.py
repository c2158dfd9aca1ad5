"""Column names, types and fixed thresholds shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine model features, in model order.
FEATURES = [
    "MONTH",
    "DAY",
    "DAY_OF_WEEK",
    "AIRLINE",
    "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE",
    "SCHEDULED_ARRIVAL",
    "DISTANCE",
]
CATEGORICAL = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
NUMERIC = ["MONTH", "DAY", "DAY_OF_WEEK", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE"]
TARGET = "ARRIVAL_DELAYED"
DELAY = "ARRIVAL_DELAY"
FLAGS = ["CANCELLED", "DIVERTED"]

# Columns a raw export must carry, and those of a labelled (processed) table.
RAW_REQUIRED = FEATURES + [DELAY] + FLAGS
LABELLED_REQUIRED = FEATURES + [TARGET]

INT_FEATURES = set(NUMERIC)
RAW_TYPES = {c: ("string" if c in CATEGORICAL else "int") for c in FEATURES}
RAW_TYPES.update({DELAY: "double", "CANCELLED": "int", "DIVERTED": "int"})

# Label threshold in minutes: strictly more than this is late.
LATE_MINUTES = 15

# Request fields, in declaration order, and the model column each feeds.
REQUEST_FIELDS = [
    "month",
    "day",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_arrival",
    "distance",
]
REQUEST_TO_FEATURE = dict(zip(REQUEST_FIELDS, FEATURES))
CODE_FIELDS = ["airline", "origin_airport", "destination_airport"]
TIME_FIELDS = ["scheduled_departure", "scheduled_arrival"]
INT_FIELDS = [f for f in REQUEST_FIELDS if f not in CODE_FIELDS]

# Inclusive value ranges of the integer request fields.
INT_RANGES = {
    "month": (1, 12),
    "day": (1, 31),
    "day_of_week": (1, 7),
    "scheduled_departure": (0, 2359),
    "scheduled_arrival": (0, 2359),
    "distance": (1, 10000),
}
# Inclusive length ranges of the code fields, measured before trimming.
CODE_LENGTHS = {"airline": (2, 5), "origin_airport": (3, 5), "destination_airport": (3, 5)}

# Year used to decide whether a day exists in a month (29 February exists).
CALENDAR_YEAR = 2024

# Point-anomaly thresholds (all strict) and drift settings.
ANOMALY_DISTANCE = 5000
ANOMALY_DEPARTURE_EARLY = 300
ANOMALY_DEPARTURE_LATE = 2300
REFERENCE_DISTANCE_MEAN = 800.0
DRIFT_THRESHOLD = 0.35
DRIFT_WINDOW = 20

ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("rule", T.StringType())])
)

LABELLED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType() if c in CATEGORICAL else T.IntegerType()) for c in FEATURES]
    + [T.StructField(TARGET, T.IntegerType())]
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("arrival_delayed", T.BooleanType()),
        T.StructField("delay_risk", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("anomaly_detected", T.BooleanType()),
        T.StructField("anomaly_reasons", T.ArrayType(T.StringType())),
        T.StructField("drift_detected", T.BooleanType()),
        T.StructField("distance_drift_score", T.DoubleType()),
    ]
)
