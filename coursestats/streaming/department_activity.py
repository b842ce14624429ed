"""Weekly activity per department, kept current while activity rows stream in.

Distinct students cannot be counted by a streaming aggregation directly, so
the stream keeps one running aggregate per (department, week, student) in
Spark's state store: rows and the sum and count of ``s_all``.  Every
micro-batch emits the keys it changed, which are stored as a partition of its
own.  The weekly report is a small aggregation of each key's newest row: rows
are summed and students are the keys with a non-NULL student id.  No watermark is set, so a late row for an old week updates its
group like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursestats.operators.joins import with_department
from coursestats.streaming.batches import BATCH, create_batch_table, store_batch
from coursestats.workspace import Workspace


KEYS = ["department_name", "num_week", "userid"]

STUDENT_WEEKS_SCHEMA = T.StructType([
    T.StructField("department_name", T.StringType(), True),
    T.StructField("num_week", T.IntegerType(), True),
    T.StructField("userid", T.IntegerType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("events", T.LongType(), True),
])


def student_week_aggregates(logs_stream: DataFrame, departments: DataFrame) -> DataFrame:
    """Streaming aggregate per (department name, week, student) of the joined rows."""
    joined = with_department(
        logs_stream.select("depart", "num_week", "userid", "s_all"), departments)
    return joined.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("s_all").cast("long").alias("events"))


def newest_aggregates(rows: DataFrame) -> DataFrame:
    """The latest batch's row of each (department name, week, student)."""
    return (rows.groupBy(*KEYS).agg(F.max_by(F.struct("n_rows", "events"), BATCH).alias("_latest"))
            .select(*KEYS, "_latest.*"))


def start_weekly_department_activity(
    spark: SparkSession,
    logs_stream: DataFrame,
    departments: DataFrame,
    ws: Workspace,
    table: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    create_batch_table(spark, table, STUDENT_WEEKS_SCHEMA, ws.new_location("student_weeks"))
    aggregates = student_week_aggregates(logs_stream, departments)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, table, batch_id, newest_aggregates, ws.new_location("student_weeks"))

    writer = (
        aggregates.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"weekly_department_activity_{ws.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def weekly_department_activity(spark: SparkSession, table: str) -> DataFrame:
    """The report from the kept aggregates: rows, active students and events per department-week."""
    return newest_aggregates(spark.table(table)).groupBy("department_name", "num_week").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count("userid").alias("active_students"),
        F.sum("events").cast("long").alias("total_events"),
    )
