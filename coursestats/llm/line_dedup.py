"""Removing boilerplate lines: lines that appear on many different sites.

A sketch of the sites is kept for each line's hash and merged by aggregation.  The
sketch's estimate settles lines far from the limit; lines near it are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.llm.rows import whole_row
from coursestats.operators.joins import bounded_broadcast
from coursestats.workspace import stored

MIN_SITES = 8
# log2 of the sketch's buckets and the error band that is counted exactly.
SKETCH_BITS = 10
NEAR = 0.15


def boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line_hash`` of every line that at least ``min_sites`` different sources contain.

    Lines without a letter or digit and documents without a source are not counted.
    """
    lines = documents.where("source IS NOT NULL").select(
        F.xxhash64("source").alias("site"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    ).where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("site", F.xxhash64("line").alias("line_hash"))
    # Most lines stay on one site, which their smallest and largest site tell without a sketch.
    spread = stored(lines.groupBy("line_hash").agg(F.min("site").alias("low"), F.max("site").alias("high"))
                    .where("low < high").select("line_hash"))
    sketches = lines.join(bounded_broadcast(spread), "line_hash", "left_semi").groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    estimated = stored(sketches.where(F.col("sites") >= min_sites * (1 - NEAR)))
    near = estimated.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line_hash")
    exact = (lines.join(near, "line_hash", "left_semi").distinct()
             .groupBy("line_hash").count().where(F.col("count") >= min_sites))
    return stored(estimated.where(F.col("sites") > min_sites * (1 + NEAR)).select("line_hash")
                  .union(exact.select("line_hash")))


def _cleaned_rows(documents: DataFrame, min_sites: int) -> DataFrame:
    """Each whole input row with its text cleaned, and the number of lines removed."""
    common = boilerplate_lines(documents, min_sites)
    rows = documents.select(whole_row(documents), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = (
        rows.select("doc_id", "text_hash", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
        .select("doc_id", "text_hash", F.xxhash64("line").alias("line_hash"))
        .join(common, "line_hash"))
    unwanted = stored(found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.collect_set("line_hash").alias("unwanted")))
    joined = rows.join(
        unwanted, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    lines = F.split("text", "\n")
    good = F.filter(lines, lambda x: ~F.array_contains("unwanted", F.xxhash64(x)))
    cleaned = joined.withColumn("good", F.when(F.col("unwanted").isNotNull(), good))
    text = F.when(F.col("good").isNull(), F.col("text")).otherwise(F.array_join("good", "\n"))
    return cleaned.select(
        F.col("row").withField("text", text).alias("row"),
        F.when(F.col("good").isNull(), 0).otherwise(F.size(lines) - F.size("good")).cast("long").alias("removed"))


def remove_boilerplate_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without boilerplate lines, plus ``removed_lines`` (their number).

    The other lines stay as they are and in order.  A NULL text stays NULL.  Rows that
    repeat an id are cleaned each by its own text.  An input column called
    ``removed_lines`` is replaced.
    """
    others = documents.drop("removed_lines")
    return _cleaned_rows(others, min_sites).select("row.*", F.col("removed").alias("removed_lines"))


def clean_documents(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without boilerplate lines, in the same columns."""
    return _cleaned_rows(documents, min_sites).select("row.*")
