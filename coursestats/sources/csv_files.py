"""Loading the portal CSV files with Spark's CSV reader.

Both files have one header line and bind by position.  Every column is read
as text first and typed afterwards with strict casts, because Spark's own
typed CSV parsing silently changes values the load must reject ('2,5' read as
25, padded integers, '7.0').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursestats.functions.numbers import strict_int
from coursestats.schema import INT_COLUMNS, LOG_COLUMN_NAMES, raw_user_logs_schema

# Marker that never occurs in the files: with it as the null value a quoted
# empty field stays the empty string while a bare empty field is NULL.
_NO_NULL_TEXT = "\u0001"


def _csv_reader(spark: SparkSession, schema: T.StructType, multiline: bool):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
    )


def read_user_logs_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """The 22 activity columns from CSV files at ``path``, typed by position.

    A line with the wrong number of fields, or an integer column holding text
    that is not an integer, fails the job when the rows are computed.
    ``multiline`` allows quoted line breaks but stops Spark from splitting a
    file between tasks, so it is off by default.
    """
    raw = _csv_reader(spark, raw_user_logs_schema(), multiline).csv(path)
    return raw.select(
        *[strict_int(c, c).alias(c) if c in INT_COLUMNS else F.col(c) for c in LOG_COLUMN_NAMES]
    )


def read_departments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The departments file: ``id`` and the name, which binds to ``department_name``."""
    schema = T.StructType([
        T.StructField("id", T.StringType(), True),
        T.StructField("department_name", T.StringType(), True),
    ])
    raw = _csv_reader(spark, schema, False).csv(path)
    return raw.select(
        strict_int(F.col("id"), "department id").cast("long").alias("id"),
        F.col("department_name"),
    )
