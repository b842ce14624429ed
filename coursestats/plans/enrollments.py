"""Students in courses: their attributes, histories, silence and shared courses."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.functions.dates import parse_assessment_date
from coursestats.functions.numbers import mean_to_two_places
from coursestats.operators.joins import bounded_broadcast
from coursestats.plans.activity import _PARSED_DATE_SQL
from coursestats.schema import COUNTER_COLUMNS, LOG_COLUMN_NAMES

# What a row says about the enrolment itself rather than about its week.
ATTRIBUTES = LOG_COLUMN_NAMES[LOG_COLUMN_NAMES.index("namer_level"):]
PAIR = ["userid", "courseid"]

# Week numbers count on from week 1, which starts on this Monday.
FIRST_MONDAY = dt.date(2025, 12, 29)

# Student-course pairs that one task counts together, and the courses of one student in a block.
TASK_PAIRS = 200_000
BLOCK_COURSES = 1024


def enrollment_records(logs: DataFrame) -> DataFrame:
    """One row per student and course: first and last week, and the latest known attributes.

    Every attribute is found on its own, as its non-NULL value in the latest week that has
    one (rows without a week come before all others), the smallest of several.  That is a
    minimum over (week counted backwards, value), so one aggregation finds all nine.  It has
    to sort its rows, so they are first dealt out by pair, into parts smaller than a file's.
    """
    week = F.col("num_week").cast("long")
    backwards = F.when(week.isNull(), F.lit(2**40)).otherwise(-week)
    latest = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(backwards.alias("week"), F.col(c).alias("value")))).alias(c)
        for c in ATTRIBUTES]
    return (
        logs.where("userid IS NOT NULL AND courseid IS NOT NULL")
        .select(*PAIR, "num_week", *ATTRIBUTES).repartition(*PAIR).groupBy(*PAIR)
        .agg(F.min("num_week").alias("first_week"), F.max("num_week").alias("last_week"), *latest)
        .select(*PAIR, "first_week", "last_week", *[F.col(c)["value"].alias(c) for c in ATTRIBUTES]))


def weekly_counters(logs: DataFrame) -> DataFrame:
    """The activity rows without the attributes that ``enrollment_records`` holds."""
    return logs.select(*[c for c in LOG_COLUMN_NAMES if c not in ATTRIBUTES])


def silent_enrollments(logs: DataFrame) -> DataFrame:
    """Students once active in a course but not in its last active week, with the weeks since.

    A week is active when one of its rows has events.  The logs are reduced to one row per
    student and course before courses are compared.
    """
    last_active = (
        logs.where("userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0")
        .groupBy(*PAIR).agg(F.max("num_week").alias("last_active_week")))
    course_end = last_active.groupBy("courseid").agg(F.max("last_active_week").alias("course_week"))
    silent = F.col("course_week").cast("long") - F.col("last_active_week")
    return (last_active.join(course_end, "courseid")
            .select(*PAIR, "last_active_week", silent.alias("weeks_silent")).where("weeks_silent > 0"))


def activity_before_assessment(logs: DataFrame, first_monday: dt.date = FIRST_MONDAY) -> DataFrame:
    """Rows, students and mean events by the number of weeks left until the assessment.

    ``weeks_before`` is 0 in the week of the assessment and negative after it.  Rows
    without a week or a readable date are left out.
    """
    days = F.datediff(parse_assessment_date("date_vatt"), F.lit(first_monday))
    weeks_before = F.floor(days / 7) + 1 - F.col("num_week")
    counters = ["s_all", "s_course_viewed", "s_q_attempt_viewed"]
    return (
        logs.withColumn("weeks_before", weeks_before).where("weeks_before IS NOT NULL")
        .groupBy("weeks_before")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userid").alias("students"),
             *[f(c).alias(f"{name}_{c}") for c in counters for name, f in (("sum", F.sum), ("count", F.count))])
        .select("weeks_before", "n_rows", "students",
                *[mean_to_two_places(f"sum_{c}", f"count_{c}").alias(f"avg_{c}") for c in counters]))


# ---------------------------------------------------------------- one record per history

def student_course_timelines(logs: DataFrame) -> DataFrame:
    """One row per student and course with its weeks in order, each with the sums of its counters.

    Rows without a week form one entry at the end.  Rows are summed per week before a
    pair's entries, at most one for each week, are gathered.
    """
    weekly = (
        logs.where("userid IS NOT NULL AND courseid IS NOT NULL").groupBy(*PAIR, "num_week")
        .agg(*[F.sum(c).alias(c) for c in COUNTER_COLUMNS]))
    entry = F.struct(F.col("num_week").isNull().alias("last"), "num_week", *COUNTER_COLUMNS)
    ordered = F.array_sort(F.collect_list(entry))
    return weekly.groupBy(*PAIR).agg(
        F.transform(ordered, lambda e: F.struct(*[e[c].alias(c) for c in ["num_week", *COUNTER_COLUMNS]]))
        .alias("weeks"))


def totals_from_timelines(timelines: DataFrame) -> DataFrame:
    """Semester totals of every student in every course, read off the stored timelines."""
    def total(c: str):
        known = F.filter(F.col("weeks")[c], lambda x: x.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda a, x: a + x))

    weeks = F.size(F.filter("weeks", lambda e: e["num_week"].isNotNull())).cast("long")
    return timelines.select(*PAIR, weeks.alias("weeks"), *[total(c).alias(c) for c in COUNTER_COLUMNS])


def running_totals_from_timelines(timelines: DataFrame) -> DataFrame:
    """Each student's events in each course week by week and to date, read off the stored timelines."""
    events = F.transform(
        F.filter("weeks", lambda e: e["num_week"].isNotNull()),
        lambda e: F.struct(e["num_week"].alias("num_week"), F.coalesce(e["s_all"], F.lit(0)).alias("week_events")))
    rows = timelines.select(*PAIR, events.alias("events"))
    so_far = F.aggregate(
        F.slice("events", 1, F.col("at") + 1), F.lit(0).cast("long"), lambda a, e: a + e["week_events"])
    return (rows.select(*PAIR, "events", F.posexplode("events").alias("at", "week"))
            .select(*PAIR, "week.num_week", "week.week_events", so_far.alias("events_to_date")))


# ---------------------------------------------------------------- courses that share students

def _shared_counter(task_pairs: int):
    """The task function that counts common students; it travels with the job as a whole."""

    def count_shared(pairs: pd.DataFrame) -> pd.DataFrame:
        """How many students of this part each pair of courses shares."""
        pairs = pairs.sort_values(["userid", "courseid"], ignore_index=True)
        courses, course = np.unique(pairs["courseid"], return_inverse=True)
        # Each row is paired with the later ones of its student.
        partners = pairs.groupby("userid").cumcount(ascending=False).to_numpy()
        block = pairs["block"].to_numpy()
        two_blocks = (pairs["block_a"] != pairs["block_b"]).to_numpy()
        counts = np.zeros(0, "int64"), np.zeros(0, "int64")
        # Students are taken in slices, so that the pairs held at once stay few.
        slices = np.cumsum(partners) // (4 * task_pairs)
        for at in range(int(slices.max(initial=0)) + 1):
            rows = np.flatnonzero(slices == at)
            left = np.repeat(rows, partners[rows])
            first = np.cumsum(partners[rows]) - partners[rows]
            right = left + 1 + np.arange(len(left)) - np.repeat(first, partners[rows])
            wanted = ~two_blocks[left] | (block[left] != block[right])
            codes = course[left[wanted]] * len(courses) + course[right[wanted]]
            codes, shared = np.unique(codes, return_counts=True)
            merged, place = np.unique(np.concatenate([counts[0], codes]), return_inverse=True)
            counts = merged, np.bincount(place, np.concatenate([counts[1], shared]), len(merged)).astype("int64")
        return pd.DataFrame({
            "course_a": courses[counts[0] // len(courses)], "course_b": courses[counts[0] % len(courses)],
            "shared": counts[1]})

    return count_shared


def course_pair_overlap(
    logs: DataFrame, min_shared: int = 10, task_pairs: int = TASK_PAIRS, block_courses: int = BLOCK_COURSES
) -> DataFrame:
    """Pairs of courses with at least ``min_shared`` common students: their number and the Jaccard index.

    Students are dealt to parts of about ``task_pairs`` enrolments.  A part counts its
    pairs of courses in memory and sends one row for each, never one per student and
    pair.  A student with more than ``block_courses`` courses is cut into blocks, and
    each two of the blocks are a part's work of their own.
    """
    taken = logs.where("userid IS NOT NULL AND courseid IS NOT NULL").select(*PAIR).distinct()
    sizes = taken.groupBy("courseid").agg(F.count(F.lit(1)).alias("students")).where(
        F.col("students") >= min_shared)
    sizes = bounded_broadcast(sizes)
    taken = taken.join(sizes, "courseid", "left_semi")
    blocks = taken.groupBy("userid").agg(F.ceil(F.count(F.lit(1)) / block_courses).cast("int").alias("blocks"))
    dealt = (
        taken.join(blocks, "userid")
        .withColumn("block", F.pmod(F.xxhash64("courseid"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*PAIR, "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")))
    parts = taken.count() // task_pairs + 1
    shared = (
        dealt.groupBy(F.pmod(F.xxhash64("userid"), F.lit(parts)), "block_a", "block_b")
        .applyInPandas(_shared_counter(task_pairs), "course_a int, course_b int, shared long")
        .groupBy("course_a", "course_b").agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= min_shared))
    either = F.col("students_a") + F.col("students_b") - F.col("shared")
    return (
        shared.join(sizes.toDF("course_a", "students_a"), "course_a")
        .join(sizes.toDF("course_b", "students_b"), "course_b")
        .select("course_a", "course_b", "shared", (F.col("shared") / either).alias("jaccard")))


# ---------------------------------------------------------------- result SQL

_LATEST = ", ".join(
    f"(arg_min({c}, (coalesce(-num_week::BIGINT, 1099511627776), {c})) FILTER (WHERE {c} IS NOT NULL)) AS {c}"
    for c in ATTRIBUTES)

ENROLLMENT_RECORDS_SQL = f"""
SELECT userid, courseid, min(num_week) AS first_week, max(num_week) AS last_week, {_LATEST}
FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL GROUP BY userid, courseid
"""

SILENT_ENROLLMENTS_SQL = """
WITH pairs AS (SELECT userid, courseid, max(num_week) AS last_active_week FROM user_logs
               WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0
               GROUP BY 1, 2)
SELECT * FROM (SELECT userid, courseid, last_active_week,
       (max(last_active_week) OVER (PARTITION BY courseid) - last_active_week)::BIGINT AS weeks_silent
FROM pairs) WHERE weeks_silent > 0
"""

_HALF_EVEN = "round_even(sum({0})::DECIMAL(28, 6) / count({0}), 2)"

ACTIVITY_BEFORE_ASSESSMENT_SQL = f"""
WITH dated AS (SELECT *, {_PARSED_DATE_SQL} AS assessed FROM user_logs),
counted AS (SELECT floor((assessed - DATE '2025-12-29') / 7.0)::BIGINT + 1 - num_week AS weeks_before, *
            FROM dated WHERE assessed IS NOT NULL AND num_week IS NOT NULL)
SELECT weeks_before, count(*)::BIGINT AS n_rows, count(DISTINCT userid)::BIGINT AS students,
       {", ".join(f"{_HALF_EVEN.format(c)} AS avg_{c}" for c in ("s_all", "s_course_viewed", "s_q_attempt_viewed"))}
FROM counted GROUP BY weeks_before
"""

COURSE_PAIR_OVERLAP_SQL = """
WITH taken AS (SELECT DISTINCT userid, courseid FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL),
sizes AS (SELECT courseid, count(*) AS students FROM taken GROUP BY courseid),
pairs AS (SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS shared
          FROM taken a JOIN taken b ON a.userid = b.userid AND a.courseid < b.courseid GROUP BY 1, 2)
SELECT course_a, course_b, shared::BIGINT AS shared, shared / (a.students + b.students - shared) AS jaccard
FROM pairs JOIN sizes a ON a.courseid = course_a JOIN sizes b ON b.courseid = course_b WHERE shared >= 10
"""
