"""CSV files whose quoted fields may hold line breaks, read without giving up file splitting.

A line break ends a record only when the quotes before it pair up.  Whether they do
depends on everything before it in the file, but only through a count: Spark reads a file
in blocks, each block counts its lines with an odd number of quotes, and running sums over
the few blocks of a file tell every block how it begins.  Lines of blocks without such a
line are records as they stand and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursestats.functions.csv import has_open_quote
from coursestats.operators.joins import bounded_broadcast
from coursestats.operators.tables import ConstraintViolation
from coursestats.workspace import cut_lineage


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path``: file_name, line_no and line.

    ``line`` is the record's text with its line breaks, ``line_no`` the number of its first
    line in the file.  Records may end with or without a carriage return.  A file that
    leaves a quote open raises ``ConstraintViolation``.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("no"),
        has_open_quote("value").cast("long").alias("odd"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("odd").alias("odds"), F.min("no").alias("first_no"))
        .select("file_name", "block", "odds",
                F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("odds_before"),
                # Numbers are consecutive inside a block, so this turns them into line numbers.
                (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first_no")).alias("shift")))
    blocks = cut_lineage(blocks)  # one small row for each block, so that the files are not read again for it
    open_file = blocks.groupBy("file_name").agg(F.sum("odds").alias("odds")).where("odds % 2 = 1").first()
    if open_file:
        raise ConstraintViolation(f"{open_file.file_name}: a quoted field is never closed")
    placed = lines.join(bounded_broadcast(blocks), ["file_name", "block"]).withColumn(
        "line_no", F.col("no") + F.col("shift"))
    plain = (F.col("odds") == 0) & (F.col("odds_before") % 2 == 0)
    records = placed.where(plain).select("file_name", "line_no", "line")
    if blocks.where(~plain).isEmpty():
        return records.withColumn("line", F.regexp_replace("line", "\r\\z", ""))
    in_block = Window.partitionBy("file_name", "block").orderBy("no")
    counted = placed.where(~plain).withColumn("odds_so_far", F.col("odds_before") + F.sum("odd").over(in_block))
    # A record of several lines begins with one odd line and ends with the next.
    broken = (F.col("odd") == 1) | (F.col("odds_so_far") % 2 == 1)
    joined = (
        counted.where(broken)
        .groupBy("file_name", F.floor((F.col("odds_so_far") + 1) / 2).alias("record"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select("file_name", F.col("parts")[0]["line_no"].alias("line_no"),
                F.array_join("parts.line", "\n").alias("line")))
    records = records.unionByName(counted.where(~broken).select(*records.columns)).unionByName(joined)
    return records.withColumn("line", F.regexp_replace("line", "\r\\z", ""))
