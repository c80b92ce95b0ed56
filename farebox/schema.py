"""Table schemas of the trip warehouse.

The raw, clean and model tables share the 20 trip columns: the 19 delivered
by the monthly files and ``source_file``, the file a row came from.  Monthly
files drift (integer versus floating rider counts, ``Airport_fee`` versus
``airport_fee``, extra columns), so every load conforms to these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns every monthly trip file delivers, in raw table order, with
# the raw table's types.
DELIVERED_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

DELIVERED_COLUMNS = [name for name, _ in DELIVERED_FIELDS]
TRIP_COLUMNS = DELIVERED_COLUMNS + ["source_file"]

DELIVERED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DELIVERED_FIELDS])
TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DELIVERED_FIELDS]
    + [T.StructField("source_file", T.StringType(), True)]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Model features and the label, in the order of the feature tables.
FEATURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("trip_duration", T.DoubleType()),
    ("pickup_dayofweek", T.LongType()),
    ("pickup_month", T.LongType()),
    ("pickup_year", T.LongType()),
    ("pickup_hour", T.LongType()),
    ("is_weekend", T.LongType()),
    ("is_credit_card", T.LongType()),
    ("total_amount", T.DoubleType()),
]
FEATURE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEATURE_FIELDS])
LABEL = "total_amount"
FEATURE_COLUMNS = [n for n, _ in FEATURE_FIELDS]
INPUT_FEATURES = [n for n in FEATURE_COLUMNS if n != LABEL]

# Landing listing: one row per object in the landing folder.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)
