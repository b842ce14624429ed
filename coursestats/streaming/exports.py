"""Streaming ingest of the weekly exports into a table of newest versions.

The stream carries export lines (``file_name``, ``line_no``,
``exported_at``, ``line``) with all lines of a file in the same micro-batch.
Each micro-batch is parsed and checked file by file as in the batch load,
reduced to its newest version of each (course, student, week) and stored as
a partition of its own.  Reading the table takes the newest version of each
key, whichever batch brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursestats.plans import loading
from coursestats.schema import LOG_COLUMN_NAMES, user_logs_schema
from coursestats.streaming.batches import create_batch_table, store_batch
from coursestats.workspace import Workspace

KEY_COLUMNS = loading.KEY_COLUMNS
VERSION_COLUMNS = LOG_COLUMN_NAMES + ["file_name", "exported_at", "line_no"]


def versions_schema() -> T.StructType:
    return T.StructType([
        *user_logs_schema().fields,
        T.StructField("file_name", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.LongType(), True),
    ])


def newest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the one with the latest ``exported_at``, then the largest ``line_no``, then the last file."""
    payload = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    return (
        rows.groupBy(*KEY_COLUMNS)
        .agg(F.max_by(payload, F.struct("exported_at", "line_no", "file_name")).alias("_v"))
        .select(*[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS])
    )


def store_export_batch(batch: DataFrame, table: str, batch_id: int, ws: Workspace) -> None:
    """Add the newest versions that one micro-batch of export lines brings."""
    # A batch has few files, and parsing is the longest step: deal the lines out to all tasks.
    parsed = loading.stage_parsed_lines(batch.repartition("file_name", "line_no"))
    status = loading.materialise_small(loading.export_file_status(batch, parsed))
    rows = loading.accepted_export_rows(batch, status, parsed)
    keyed = rows.where(F.col("courseid").isNotNull() & F.col("userid").isNotNull()
                       & F.col("num_week").isNotNull())
    store_batch(newest_per_key(keyed), table, batch_id, newest_per_key,
                ws.new_location("export_versions"))


def start_export_ingest(
    spark: SparkSession,
    lines_stream: DataFrame,
    ws: Workspace,
    table: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what is there and stops."""
    create_batch_table(spark, table, versions_schema(), ws.new_location("export_versions"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_export_batch(batch, table, batch_id, ws)

    writer = (
        lines_stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"export_ingest_{ws.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def newest_versions(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of each key: the 22 columns, ``file_name`` and ``exported_at``."""
    return newest_per_key(spark.table(table)).select(*LOG_COLUMN_NAMES, "file_name", "exported_at")
