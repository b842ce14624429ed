"""Cheap estimates for dashboards and skew checks at scale.

These aggregate in one pass with fixed-size sketches per group (HyperLogLog
registers, quantile summaries), so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.operators.joins import with_department
from coursestats.workspace import cut_lineage

# Relative standard deviation of the distinct-count sketch; 5% is five of them.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_students_per_department(
    logs: DataFrame, departments: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct students per department name (HyperLogLog++)."""
    joined = with_department(logs.select("depart", "userid"), departments)
    return joined.groupBy("department_name").agg(
        F.approx_count_distinct("userid", rsd).cast("long").alias("students")
    )


def approx_activity_quantiles_per_week(
    logs: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per week: row count and approximate median and 90th percentile of ``s_all``.

    The percentiles are values that occur in the week's rows, within a rank
    error of ``n / accuracy``.
    """
    rows = logs.where(F.col("num_week").isNotNull() & F.col("s_all").isNotNull())
    q = F.percentile_approx("s_all", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("num_week")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("num_week", "n", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))
    )


def course_row_counts(logs: DataFrame) -> DataFrame:
    """Rows per non-NULL course; combined inside each task, so hot courses cost nothing extra."""
    return logs.where(F.col("courseid").isNotNull()).groupBy("courseid").agg(
        F.count(F.lit(1)).alias("est_rows"))


def approx_course_heavy_hitters(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Courses holding at least ``min_share`` of all rows with a course, with their row counts.

    The per-course counts are exact: counting per course combines inside
    every task, so the shuffle carries one row per course and task, less
    than any sketch would, and the table of counts is materialised once.
    The total is the sum of that small table.
    """
    counts = cut_lineage(course_row_counts(logs))
    total = counts.agg(F.sum("est_rows").alias("n")).first()["n"] or 0
    return counts.where(F.col("est_rows") >= F.lit(min_share * total)).select(
        "courseid", F.col("est_rows").cast("long").alias("est_rows"))
