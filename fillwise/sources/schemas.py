"""Declared schemas of the inspection tables."""

from pyspark.sql import types as T

MEASUREMENTS = [
    ("temp_c", T.DoubleType()),
    ("pressure_kpa", T.DoubleType()),
    ("vibration_mm_s", T.DoubleType()),
    ("torque_nm", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("cycle_ms", T.IntegerType()),
    ("material", T.StringType()),
    ("shift", T.StringType()),
    ("coated", T.BooleanType()),
]


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


UNITS = _struct([
    ("unit_id", T.LongType()),
    ("line_id", T.LongType()),
    ("observed_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
    *MEASUREMENTS,
    ("defect_class", T.StringType()),
    ("note", T.StringType()),
])

UNIT_TRUTH = _struct([
    ("unit_id", T.LongType()),
    ("line_id", T.LongType()),
    ("observed_at", T.TimestampType()),
    *MEASUREMENTS,
    ("defect_class", T.StringType()),
])

MEASURE_CATALOG = _struct([
    ("feature", T.StringType()),
    ("pos", T.IntegerType()),
    ("kind", T.StringType()),
    ("unit", T.StringType()),
    ("price", T.DoubleType()),
])

FEED_MESSAGES = _struct([
    ("msg_id", T.LongType()),
    ("line_id", T.LongType()),
    ("sent_at", T.TimestampType()),
    ("payload", T.StringType()),
    ("defect_class", T.StringType()),
])

PURCHASE_REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("account_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("quality_gain", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("candidates", T.ArrayType(T.StringType())),
])

MODEL_OUTPUTS = _struct([
    ("unit_id", T.LongType()),
    ("line_id", T.LongType()),
    ("scored_at", T.TimestampType()),
    ("model_version", T.StringType()),
    ("actual", T.StringType()),
    ("predicted", T.StringType()),
])

TABLES = {
    "units": UNITS,
    "unit_truth": UNIT_TRUTH,
    "measure_catalog": MEASURE_CATALOG,
    "feed_messages": FEED_MESSAGES,
    "purchase_requests": PURCHASE_REQUESTS,
    "model_outputs": MODEL_OUTPUTS,
}

UNIT_KEYS = ["unit_id", "loaded_at"]
