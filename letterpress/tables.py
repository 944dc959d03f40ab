"""Declared schemas of the four record kinds and a reader for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Field order of one archived mail record.
MAIL_FIELDS = ["message_id", "sent_at", "sender", "subject", "body", "reply_to"]

MAIL_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MAIL_FIELDS])

# One pre-aggregated metric summary line.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("colo", T.StringType()),
        T.StructField("pool", T.StringType()),
        T.StructField("report", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("min", T.IntegerType()),
        T.StructField("max", T.IntegerType()),
        T.StructField("sum", T.IntegerType()),
    ]
)
REPORT_FIELDS = [f.name for f in REPORT_SCHEMA.fields]

# One person of the delimited user list.
USER_SCHEMA = T.StructType(
    [
        T.StructField("given_name", T.StringType()),
        T.StructField("middle_initial", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("guid", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("company", T.StringType()),
        T.StructField("occupation", T.StringType()),
    ]
)
USER_FIELDS = [f.name for f in USER_SCHEMA.fields]

# The four user fields the XML conversion keeps (positions 0, 1, 2 and 6).
USER_XML_FIELDS = ["given_name", "middle_initial", "last_name", "email_address"]

# One taxi ride event.
RIDE_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("passenger_cnt", T.IntegerType()),
    ]
)
RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream finds the table ``name``, stored as one Parquet file or as a folder of them.

    A stream takes a plain path for a folder, so the name is given as a pattern that only it matches.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
