"""The airline on-time layout and the fixed settings of the delay workflow.

The column list follows the public 29-column airline on-time layout; the
bucket edges, grids and split sizes are the workflow's fixed settings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the public airline on-time layout, in file order, with
# the type each one is read as.
LAYOUT: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "int"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "int"),
    ("ArrDelay", "int"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "int"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "int"),
    ("WeatherDelay", "int"),
    ("NASDelay", "int"),
    ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]

LAYOUT_NAMES: list[str] = [name for name, _ in LAYOUT]
INT_COLUMNS: list[str] = [name for name, kind in LAYOUT if kind == "int"]
STRING_COLUMNS: list[str] = [name for name, kind in LAYOUT if kind == "string"]

# The exact header line a delivered CSV file must start with.
HEADER_LINE: str = ",".join(LAYOUT_NAMES)

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if kind == "int" else T.StringType(), True)
        for name, kind in LAYOUT
    ]
)

# Lineage columns of the history table: file name and 1-based line number.
KEYS: list[str] = ["source_file", "line_no"]

HISTORY_SCHEMA = T.StructType(
    LAYOUT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)

# Year plus every column that is only known after take-off.
FORBIDDEN_COLUMNS: list[str] = [
    "Year",
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Identifiers treated as unrelated to delay.
IDENTIFIER_COLUMNS: list[str] = ["TailNum", "FlightNum"]

CANCELLATION_COLUMNS: list[str] = ["Cancelled", "CancellationCode"]

LABEL = "ArrDelay"

# The five model features, in vector order.
FEATURES: list[str] = ["DepTime", "CRSDepTime", "CRSArrTime", "TotalDepDelay", "DepTimePeriod"]

# Text columns that get a frequency index.
CATEGORY_COLUMNS: list[str] = ["UniqueCarrier", "Origin", "Dest", "Route"]

# Fixed bucket edges: scheduled departure in six 4-hour periods, day of month
# in four weeks, day of week in two parts (days 1-3 and 4-7).
DEPARTURE_PERIOD_EDGES: list[float] = [0, 400, 800, 1200, 1600, 2000, 2400]
WEEK_OF_MONTH_EDGES: list[float] = [1, 7, 14, 21, 31]
PART_OF_WEEK_EDGES: list[float] = [1, 4, 7]

DISTANCE_BUCKETS = 10
QUANTILE_RELATIVE_ERROR = 0.001

# Search grids of the delay models.
LINEAR_REG_PARAMS: list[float] = [0.1, 0.01, 0.001]
LINEAR_ELASTIC_NET_PARAMS: list[float] = [0.0, 0.5, 1.0]
TREE_MAX_DEPTHS: list[int] = [5, 10, 15]
TREE_MAX_BINS = 32
NUM_FOLDS = 3
TEST_FRACTION = 0.1
PCA_COMPONENTS = 5
