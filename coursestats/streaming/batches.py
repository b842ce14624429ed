"""Tables that streams extend, with one partition for each micro-batch.

A micro-batch writes its rows to a new folder and points its partition there.  It never
rewrites what earlier batches stored, and a replay replaces only its own rows.  A key may
so have several versions; readers take the newest.  Now and then a batch stores the newest
versions of the whole table, and the earlier partitions leave the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursestats.operators.tables import create_partitioned_table_if_absent

BATCH = "batch_id"
COMPACT_EVERY = 64


def create_batch_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Create an empty table of ``schema`` that ``store_batch`` can extend, unless it exists."""
    create_partitioned_table_if_absent(
        spark, table, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]), BATCH, location)


def store_batch(
    rows: DataFrame,
    table: str,
    batch_id: int,
    newest: Callable[[DataFrame], DataFrame],
    location: str,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Make ``rows`` the partition of micro-batch ``batch_id``, stored in the new folder ``location``.

    Every ``compact_every`` batches the partition gets ``newest`` of the whole table and
    replaces the earlier ones.  The table's own rows of the batch take part in that, so a
    batch that stopped after replacing them can be replayed.
    """
    spark = rows.sparkSession
    compact = (batch_id + 1) % compact_every == 0
    if compact:
        rows = newest(spark.table(table).unionByName(
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))))
    rows.write.mode("errorifexists").parquet(location)
    partition = f"PARTITION ({BATCH} = {batch_id})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{location}'")
    if compact:
        stored = (int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
        earlier = ", ".join(f"PARTITION ({BATCH} = {b})" for b in stored if b < batch_id)
        if earlier:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {earlier}")
    spark.catalog.refreshTable(table)
