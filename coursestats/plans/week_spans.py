"""Distinct students over any span of weeks, from small stored summaries.

Weekly numbers of distinct students cannot be added up, because a student may come back.
HyperLogLog sketches can be merged instead: one sketch of bounded size for each department
and week answers every span without the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.operators.joins import with_department

# 2^14 registers: a standard error of about 0.8% in at most 16 KB.
SKETCH_BITS = 14
FIRST_WEEK, LAST_WEEK = 6, 23


def week_summaries(
    logs: DataFrame, departments: DataFrame, first_week: int = FIRST_WEEK, last_week: int = LAST_WEEK
) -> DataFrame:
    """One sketch of the students of each department name and week.

    Rows without a student, week or known department, and weeks outside the semester, are left out.
    """
    rows = logs.select("userid", "num_week", "depart").where(
        F.col("userid").isNotNull() & F.col("num_week").between(first_week, last_week))
    return (with_department(rows, departments).groupBy("department_name", "num_week")
            .agg(F.hll_sketch_agg("userid", F.lit(SKETCH_BITS)).alias("students")))


def students_in_week_span(
    summaries: DataFrame, first_week: int = FIRST_WEEK, last_week: int = LAST_WEEK
) -> DataFrame:
    """Estimated distinct students of each department for every span of weeks with activity.

    Spans that begin in the same week are built from one another by merging one more
    week.  The work depends on the departments and weeks, not on the students.
    """
    weeks = F.sequence(F.lit(first_week), F.lit(last_week))
    grid = summaries.select("department_name").distinct().withColumn("num_week", F.explode(weeks))
    weekly = grid.join(summaries, ["department_name", "num_week"], "left")
    starts = weekly.withColumn("first_week", F.explode(F.sequence(F.lit(first_week), F.col("num_week"))))
    so_far = Window.partitionBy("department_name", "first_week").orderBy("num_week")
    return (
        starts.select("department_name", "first_week", F.col("num_week").alias("last_week"),
                      F.count("students").over(so_far).alias("active_weeks"),
                      F.hll_sketch_estimate(F.hll_union_agg("students").over(so_far)).alias("students"))
        .where("active_weeks > 0").drop("active_weeks"))
