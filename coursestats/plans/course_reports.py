"""The semester report of every course, kept current while corrected exports are merged.

The report is built from sums per week, course and student.  They are stored by week, so
a merge that replaces some weeks of the logs only needs the sums of those weeks again.
Before a merge changes the logs, the weeks it will replace are written down, and they are
struck off when their sums are stored; a run that stopped in between is so made good by
the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursestats.operators.aggregates import argmax_per_group
from coursestats.operators.tables import (
    create_partitioned_table_if_absent, create_table_if_absent, replace_table, upsert_partitions)
from coursestats.plans.pipelines import merge_new_exports, week_partition
from coursestats.schema import WEEK_PARTITION
from coursestats.workspace import Workspace

SUMS_SCHEMA = T.StructType([
    T.StructField("courseid", T.IntegerType()), T.StructField("userid", T.IntegerType()),
    T.StructField("num_week", T.IntegerType()), T.StructField("events", T.LongType()),
    T.StructField(WEEK_PARTITION, T.IntegerType())])
# A change names the weeks that a merge replaces; the same change without a week ends it.
CHANGES_SCHEMA = "change string, week int"


def student_week_sums(logs: DataFrame) -> DataFrame:
    """Events per course, student and week; rows without a course are left out."""
    # Dealt out by week first, so that each task writes few weeks.
    rows = logs.where("courseid IS NOT NULL").select("num_week", "courseid", "userid", "s_all")
    return (rows.repartitionByRange("num_week", "courseid", "userid").groupBy("courseid", "userid", "num_week")
            .agg(F.sum("s_all").alias("events")).withColumn(WEEK_PARTITION, week_partition()))


def course_report(sums: DataFrame) -> DataFrame:
    """Students, events and busiest week of every course, from its sums per student and week.

    ``peak_week`` is the week with the most events, the first of several; it and
    ``peak_events`` are NULL when no week has a count.
    """
    totals = sums.groupBy("courseid").agg(
        F.count_distinct("userid").alias("students"), F.sum("events").alias("total_events"))
    weekly = sums.groupBy("courseid", "num_week").agg(F.sum("events").alias("peak_events"))
    peaks = argmax_per_group(weekly, ["courseid"], "peak_events", "num_week", "peak_week")
    return totals.join(peaks, "courseid", "left").select(
        "courseid", "students", "total_events", "peak_week", "peak_events")


def update_course_reports(
    spark: SparkSession, lines: DataFrame, logs_table: str, ledger: str, ws: Workspace
) -> DataFrame:
    """Merge the export files that ``ledger`` has not recorded, and bring the stored report up to date.

    The first call covers the whole of ``logs_table``; later ones read only weeks that a
    merge replaced.  Equals a full recomputation over the merged table, whatever the order
    of the files; merging the same files again changes nothing.
    """
    sums, changes = ws.table("student_week_sums"), ws.table("replaced_weeks")
    known = spark.catalog.tableExists(sums)
    create_table_if_absent(
        spark, changes, T._parse_datatype_string(CHANGES_SCHEMA), ws.new_location("replaced_weeks"))

    def write_down(weeks: list[int]) -> None:
        change = uuid.uuid4().hex
        spark.createDataFrame([(change, week) for week in weeks], CHANGES_SCHEMA).coalesce(1).write.insertInto(changes)

    merge_new_exports(spark, lines, logs_table, ledger, ws, write_down)
    noted = spark.table(changes)
    open_changes = noted.where("week IS NOT NULL").join(
        noted.where("week IS NULL").select("change"), "change", "left_anti").collect()
    logs = spark.table(logs_table)
    if known:
        logs = logs.where(week_partition().isin([row.week for row in open_changes]))
        if WEEK_PARTITION in logs.columns:  # lets the scan skip the other weeks' folders
            logs = logs.where(F.col(WEEK_PARTITION).isin([row.week for row in open_changes]))
    if open_changes or not known:
        create_partitioned_table_if_absent(
            spark, sums, SUMS_SCHEMA, WEEK_PARTITION, ws.lasting_location("student_week_sums"))
        upsert_partitions(student_week_sums(logs), sums, WEEK_PARTITION,
                          lambda current, updates: updates, ws.new_location("student_week_sums"))
        report = course_report(spark.table(sums))
        replace_table(report, ws.table("course_reports"), ws.new_location("course_reports"))
    if open_changes:
        done = [(change, None) for change in {row.change for row in open_changes}]
        spark.createDataFrame(done, CHANGES_SCHEMA).coalesce(1).write.insertInto(changes)
    return spark.table(ws.table("course_reports"))
