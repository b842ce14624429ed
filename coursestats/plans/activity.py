"""Activity analytics over the weekly logs: per department, course, student and week.

Conventions as in ``coursestats.plans.reports``: lazy DataFrames, NULL
measures rank last, ties break on the key, and each ``*_SQL`` constant states
the same result in SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.functions.dates import parse_assessment_date
from coursestats.functions.numbers import mean_to_two_places, strict_int
from coursestats.functions.text import decode_funding, sorted_distinct_join
from coursestats.operators.aggregates import argmax_per_group, top_k, top_k_per_group
from coursestats.operators.joins import bounded_broadcast, with_department
from coursestats.plans.reports import round2_sql
from coursestats.schema import AVG_COLUMNS, COUNTER_COLUMNS, LOG_COLUMN_NAMES, VALID_GRADES
from coursestats.workspace import stored

_JOIN_SQL = "user_logs l JOIN departments d ON TRY_CAST(l.depart AS INTEGER) = d.id"
_FUNDING_SQL = ("CASE WHEN name_osno = '1' THEN 'бюджет' WHEN name_osno = '2' THEN 'контракт' "
                "ELSE name_osno END")


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- per department

def weekly_activity_by_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name and week: rows, distinct active students and total events."""
    joined = with_department(logs.select("depart", "num_week", "userid", "s_all"), departments)
    return joined.groupBy("department_name", "num_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("userid").alias("active_students"),
        F.sum("s_all").cast("long").alias("total_events"),
    )


WEEKLY_ACTIVITY_BY_DEPARTMENT_SQL = f"""
SELECT d.department_name, l.num_week, count(*)::BIGINT AS n_rows,
       count(DISTINCT l.userid)::BIGINT AS active_students, sum(l.s_all)::BIGINT AS total_events
FROM {_JOIN_SQL} GROUP BY d.department_name, l.num_week
"""


def department_course_students(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name and course: distinct students and rows."""
    joined = with_department(
        logs.where(F.col("courseid").isNotNull()).select("depart", "courseid", "userid"),
        departments,
    )
    return joined.groupBy("department_name", "courseid").agg(
        F.count_distinct("userid").alias("students"), F.count(F.lit(1)).alias("n_rows")
    )


DEPARTMENT_COURSE_STUDENTS_SQL = f"""
SELECT d.department_name, l.courseid, count(DISTINCT l.userid)::BIGINT AS students,
       count(*)::BIGINT AS n_rows
FROM {_JOIN_SQL} WHERE l.courseid IS NOT NULL GROUP BY d.department_name, l.courseid
"""


def grade_distribution_by_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct students per department name and grade '2'-'5'."""
    graded = logs.where(F.col("namer_level").isin(*VALID_GRADES)).select(
        "depart", "namer_level", "userid"
    )
    return (
        with_department(graded, departments)
        .groupBy("department_name", "namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
    )


GRADE_DISTRIBUTION_BY_DEPARTMENT_SQL = f"""
SELECT d.department_name, l.namer_level, count(DISTINCT l.userid)::BIGINT AS student_count
FROM {_JOIN_SQL} WHERE l.namer_level IN ('2', '3', '4', '5')
GROUP BY d.department_name, l.namer_level
"""


def top_students_per_department(
    logs: DataFrame, departments: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` students with the most events in each department name.

    Students rank by total events (NULL last), ties by smallest id.  Totals
    are aggregated first; the ranking then keeps at most ``k`` rows per
    department in every task before the shuffle.
    """
    joined = with_department(
        logs.where(F.col("userid").isNotNull()).select("depart", "userid", "s_all"), departments
    )
    totals = joined.groupBy("department_name", "userid").agg(
        F.sum("s_all").cast("long").alias("total_events")
    )
    ranked = top_k_per_group(
        totals, ["department_name"], [F.desc_nulls_last("total_events"), F.asc("userid")], k
    )
    return ranked.select("department_name", "rank", "userid", "total_events")


TOP_STUDENTS_PER_DEPARTMENT_SQL = f"""
SELECT department_name, rank::INTEGER AS rank, userid, total_events FROM (
  SELECT department_name, userid, total_events,
         row_number() OVER (PARTITION BY department_name
                            ORDER BY total_events DESC NULLS LAST, userid) AS rank
  FROM (SELECT d.department_name, l.userid, sum(l.s_all)::BIGINT AS total_events
        FROM {_JOIN_SQL} WHERE l.userid IS NOT NULL GROUP BY d.department_name, l.userid) t
) r WHERE rank <= 3
"""


def department_peak_week(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name, the week with the most events (ties to the smallest week)."""
    joined = with_department(
        logs.where(F.col("num_week").isNotNull()).select("depart", "num_week", "s_all"),
        departments,
    )
    weekly = joined.groupBy("department_name", "num_week").agg(
        F.sum("s_all").cast("long").alias("events")
    )
    return argmax_per_group(weekly, ["department_name"], "events", "num_week", "peak_week")


DEPARTMENT_PEAK_WEEK_SQL = f"""
SELECT department_name, peak_week, events FROM (
  SELECT department_name, num_week AS peak_week, events,
         row_number() OVER (PARTITION BY department_name ORDER BY events DESC, num_week) AS rn
  FROM (SELECT d.department_name, l.num_week, sum(l.s_all)::BIGINT AS events
        FROM {_JOIN_SQL} WHERE l.num_week IS NOT NULL GROUP BY 1, 2) t
  WHERE events IS NOT NULL
) r WHERE rn = 1
"""


def activity_rollup(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Total events per department and course, department subtotals and a grand total.

    The logs are first summed per (department, course); the roll-up then runs
    over that small table, so only one shuffle touches the logs.  The grand
    total is there even when no row joins a department.
    """
    joined = with_department(logs.select("depart", "courseid", "s_all"), departments)
    per_course = joined.groupBy("department_name", "courseid").agg(
        F.sum("s_all").alias("_events")
    )
    rolled = per_course.rollup("department_name", "courseid").agg(
        F.sum("_events").cast("long").alias("total_events"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, F.lit("course")).otherwise(F.lit("department"))
    total = per_course.agg(F.sum("_events").cast("long").alias("total_events"))
    return rolled.where("_g < 3").select(
        level.alias("level"), "department_name", "courseid", "total_events"
    ).unionByName(total.select(F.lit("all").alias("level"), "total_events"), allowMissingColumns=True)


ACTIVITY_ROLLUP_SQL = f"""
SELECT CASE grouping(d.department_name, l.courseid) WHEN 0 THEN 'course'
            WHEN 1 THEN 'department' ELSE 'all' END AS level,
       d.department_name, l.courseid, sum(l.s_all)::BIGINT AS total_events
FROM {_JOIN_SQL}
GROUP BY ROLLUP (d.department_name, l.courseid)
"""


def course_department_share(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """For each course, the share of its students coming from each department name."""
    joined = with_department(
        logs.where(_not_null("courseid", "userid")).select("courseid", "userid", "depart"),
        departments,
    )
    # One row per student and course first; each then counts once for every department
    # name and once, under NULL, for the course.
    names = F.concat(F.collect_set("department_name"), F.array(F.lit(None).cast("string")))
    counted = (
        joined.groupBy("courseid", "userid").agg(names.alias("_names"))
        .select("courseid", F.explode("_names").alias("department_name"))
        .groupBy("courseid", "department_name").agg(F.count(F.lit(1)).alias("students"))
    )
    total = F.max(F.when(F.col("department_name").isNull(), F.col("students"))).over(
        Window.partitionBy("courseid"))
    return counted.withColumn("_total", total).where(F.col("department_name").isNotNull()).select(
        "courseid", "department_name", "students",
        (F.col("students") / F.col("_total")).alias("share"),
    )


COURSE_DEPARTMENT_SHARE_SQL = f"""
WITH j AS (SELECT l.courseid, l.userid, d.department_name FROM {_JOIN_SQL}
           WHERE l.courseid IS NOT NULL AND l.userid IS NOT NULL),
p AS (SELECT courseid, department_name, count(DISTINCT userid) AS students FROM j GROUP BY 1, 2),
t AS (SELECT courseid, count(DISTINCT userid) AS total FROM j GROUP BY 1)
SELECT p.courseid, p.department_name, p.students::BIGINT AS students,
       p.students / t.total AS share
FROM p JOIN t USING (courseid)
"""


def orphan_department_codes(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Department codes matching no department id, with their rows and students.

    Codes are compared by integer value ('07' is 7); text that is not an
    integer fails the job.
    """
    codes = logs.where(F.col("depart").isNotNull()).select(
        "depart", "userid", strict_int("depart", "department code").alias("depart_id")
    )
    ids = bounded_broadcast(departments.select(F.col("id").cast("long").alias("_id")))
    orphans = codes.join(ids, codes["depart_id"].cast("long") == ids["_id"], "left_anti")
    return orphans.groupBy("depart", "depart_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("userid").alias("students")
    )


ORPHAN_DEPARTMENT_CODES_SQL = """
SELECT depart, CAST(depart AS INTEGER) AS depart_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT userid)::BIGINT AS students
FROM user_logs
WHERE depart IS NOT NULL AND CAST(depart AS INTEGER) NOT IN (SELECT id FROM departments)
GROUP BY depart
"""


# ---------------------------------------------------------------- per course

def course_weekly_engagement(logs: DataFrame) -> DataFrame:
    """Per course and week: totals of the five counters and distinct students."""
    return logs.groupBy("courseid", "num_week").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTER_COLUMNS],
        F.count_distinct("userid").alias("students"),
    )


COURSE_WEEKLY_ENGAGEMENT_SQL = (
    "SELECT courseid, num_week, "
    + ", ".join(f"sum({c})::BIGINT AS {c}" for c in COUNTER_COLUMNS)
    + ", count(DISTINCT userid)::BIGINT AS students FROM user_logs GROUP BY courseid, num_week"
)


def peak_week_per_course(logs: DataFrame) -> DataFrame:
    """Per course, the week with the most events (ties to the smallest week)."""
    weekly = (
        logs.where(_not_null("courseid", "num_week"))
        .groupBy("courseid", "num_week")
        .agg(F.sum("s_all").cast("long").alias("events"))
    )
    return argmax_per_group(weekly, ["courseid"], "events", "num_week", "peak_week")


PEAK_WEEK_PER_COURSE_SQL = """
SELECT courseid, peak_week, events FROM (
  SELECT courseid, num_week AS peak_week, events,
         row_number() OVER (PARTITION BY courseid ORDER BY events DESC, num_week) AS rn
  FROM (SELECT courseid, num_week, sum(s_all)::BIGINT AS events FROM user_logs
        WHERE courseid IS NOT NULL AND num_week IS NOT NULL GROUP BY 1, 2) t
  WHERE events IS NOT NULL
) r WHERE rn = 1
"""


def top_courses_by_activity(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses with the most events, ranked from 1, with their students."""
    per_course = logs.where(F.col("courseid").isNotNull()).groupBy("courseid").agg(
        F.sum("s_all").cast("long").alias("total_events"),
        F.count_distinct("userid").alias("students"),
    )
    order = [F.desc_nulls_last("total_events"), F.asc("courseid")]
    best = top_k(per_course, order, k)
    # At most k rows remain, so numbering them in one task is free.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "courseid", "total_events", "students")


TOP_COURSES_BY_ACTIVITY_SQL = """
SELECT (row_number() OVER (ORDER BY total_events DESC NULLS LAST, courseid))::INTEGER AS rank,
       courseid, total_events, students
FROM (SELECT courseid, sum(s_all)::BIGINT AS total_events,
             count(DISTINCT userid)::BIGINT AS students
      FROM user_logs WHERE courseid IS NOT NULL GROUP BY courseid) t
ORDER BY rank LIMIT 10
"""


def week_over_week_change(logs: DataFrame) -> DataFrame:
    """Per course and week: events, the previous calendar week's events and the change.

    The previous week is ``num_week - 1``; when that week has no rows the
    previous value is NULL.  After aggregation a course holds one row per
    week, so the per-course window is small.
    """
    weekly = (
        logs.where(_not_null("courseid", "num_week"))
        .groupBy("courseid", "num_week")
        .agg(F.sum("s_all").cast("long").alias("events"))
    )
    w = Window.partitionBy("courseid").orderBy("num_week")
    prev = F.lag(F.struct("num_week", "events")).over(w)
    with_prev = weekly.withColumn("_prev", prev)
    prev_events = F.when(F.col("_prev.num_week") == F.col("num_week") - 1, F.col("_prev.events"))
    return with_prev.select(
        "courseid", "num_week", "events",
        prev_events.alias("prev_events"),
        (F.col("events") - prev_events).alias("change"),
    )


WEEK_OVER_WEEK_CHANGE_SQL = """
WITH w AS (SELECT courseid, num_week, sum(s_all)::BIGINT AS events FROM user_logs
           WHERE courseid IS NOT NULL AND num_week IS NOT NULL GROUP BY 1, 2)
SELECT a.courseid, a.num_week, a.events, b.events AS prev_events, a.events - b.events AS change
FROM w a LEFT JOIN w b ON a.courseid = b.courseid AND b.num_week = a.num_week - 1
"""


def assessment_dates(logs: DataFrame) -> DataFrame:
    """Per course: first and last parsed assessment dates, unparsed and NULL counts.

    A course has few distinct dates, so each is parsed once and counts for its rows.
    """
    texts = (logs.where(F.col("courseid").isNotNull()).groupBy("courseid", "date_vatt")
             .agg(F.count(F.lit(1)).alias("n")))
    dated = texts.withColumn("parsed", parse_assessment_date("date_vatt"))
    rows_where = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    return dated.groupBy("courseid").agg(
        F.min("parsed").alias("first_date"),
        F.max("parsed").alias("last_date"),
        rows_where(F.col("date_vatt").isNotNull() & F.col("parsed").isNull()).alias("n_unparsed"),
        rows_where(F.col("date_vatt").isNull()).alias("n_null"),
    )


_PARSED_DATE_SQL = """COALESCE(
  CASE WHEN regexp_full_match(date_vatt, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
        AND strftime(try_strptime(date_vatt, '%d.%m.%Y'), '%d.%m.%Y') = date_vatt
       THEN CAST(try_strptime(date_vatt, '%d.%m.%Y') AS DATE) END,
  CASE WHEN regexp_full_match(date_vatt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND strftime(try_strptime(date_vatt, '%Y-%m-%d'), '%Y-%m-%d') = date_vatt
       THEN CAST(try_strptime(date_vatt, '%Y-%m-%d') AS DATE) END)"""

ASSESSMENT_DATES_SQL = f"""
SELECT courseid, min(p) AS first_date, max(p) AS last_date,
       count(*) FILTER (WHERE date_vatt IS NOT NULL AND p IS NULL)::BIGINT AS n_unparsed,
       count(*) FILTER (WHERE date_vatt IS NULL)::BIGINT AS n_null
FROM (SELECT courseid, date_vatt, {_PARSED_DATE_SQL} AS p FROM user_logs
      WHERE courseid IS NOT NULL) t
GROUP BY courseid
"""


# ---------------------------------------------------------------- per student

def student_course_totals(logs: DataFrame) -> DataFrame:
    """Per student and course: distinct active weeks and the five counter totals."""
    return logs.where(_not_null("userid", "courseid")).groupBy("userid", "courseid").agg(
        F.count_distinct("num_week").alias("weeks"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTER_COLUMNS],
    )


STUDENT_COURSE_TOTALS_SQL = (
    "SELECT userid, courseid, count(DISTINCT num_week)::BIGINT AS weeks, "
    + ", ".join(f"sum({c})::BIGINT AS {c}" for c in COUNTER_COLUMNS)
    + " FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL GROUP BY userid, courseid"
)


def inactive_student_courses(logs: DataFrame) -> DataFrame:
    """Student-course pairs whose events sum to 0 or are all NULL."""
    return (
        logs.where(_not_null("userid", "courseid"))
        .groupBy("userid", "courseid")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("s_all").cast("long").alias("total_events"))
        .where(F.col("total_events").isNull() | (F.col("total_events") == 0))
    )


INACTIVE_STUDENT_COURSES_SQL = """
SELECT userid, courseid, count(*)::BIGINT AS n_rows, sum(s_all)::BIGINT AS total_events
FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL
GROUP BY userid, courseid HAVING sum(s_all) IS NULL OR sum(s_all) = 0
"""


def cumulative_activity(logs: DataFrame) -> DataFrame:
    """Each student's running total of events in each course, week by week."""
    weekly = (
        logs.where(_not_null("userid", "courseid", "num_week"))
        .groupBy("userid", "courseid", "num_week")
        .agg(F.coalesce(F.sum("s_all"), F.lit(0)).cast("long").alias("week_events"))
    )
    w = (Window.partitionBy("userid", "courseid").orderBy("num_week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.withColumn("events_to_date", F.sum("week_events").over(w).cast("long"))


CUMULATIVE_ACTIVITY_SQL = """
SELECT userid, courseid, num_week, week_events,
       (sum(week_events) OVER (PARTITION BY userid, courseid ORDER BY num_week))::BIGINT
         AS events_to_date
FROM (SELECT userid, courseid, num_week, coalesce(sum(s_all), 0)::BIGINT AS week_events
      FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL
      GROUP BY 1, 2, 3) t
"""


def missing_weeks(logs: DataFrame) -> DataFrame:
    """Weeks with no row strictly inside each student's span of weeks in a course.

    Only gaps are expanded: each present week is paired with the next
    present week, and the weeks between them are generated, so the work is
    proportional to the rows present plus the weeks reported.
    """
    weeks = (
        logs.where(_not_null("userid", "courseid", "num_week"))
        .select("userid", "courseid", "num_week")
        .distinct()
    )
    w = Window.partitionBy("userid", "courseid").orderBy("num_week")
    gaps = weeks.withColumn("_next", F.lead("num_week").over(w)).where(
        F.col("_next") > F.col("num_week") + 1
    )
    return gaps.select(
        "userid", "courseid",
        F.explode(F.sequence(F.col("num_week") + 1, F.col("_next") - 1)).alias("missing_week"),
    )


MISSING_WEEKS_SQL = """
WITH p AS (SELECT DISTINCT userid, courseid, num_week FROM user_logs
           WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL),
s AS (SELECT userid, courseid, min(num_week) AS lo, max(num_week) AS hi FROM p GROUP BY 1, 2)
SELECT s.userid, s.courseid, g.w::INTEGER AS missing_week
FROM s, LATERAL generate_series(s.lo + 1, s.hi - 1) AS g(w)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.userid = s.userid AND p.courseid = s.courseid
                  AND p.num_week = g.w)
"""


def student_department_changes(logs: DataFrame) -> DataFrame:
    """Students with more than one distinct department code, with the codes.

    The codes per student are bounded by the set of department codes, so
    they are collected in one aggregation that combines inside each task.
    """
    return (
        logs.where(_not_null("userid", "depart"))
        .groupBy("userid")
        .agg(
            F.size(F.collect_set("depart")).cast("long").alias("n_codes"),
            sorted_distinct_join("depart").alias("codes"),
        )
        .where(F.col("n_codes") > 1)
    )


STUDENT_DEPARTMENT_CHANGES_SQL = """
SELECT userid, count(DISTINCT depart)::BIGINT AS n_codes,
       string_agg(DISTINCT depart, ', ' ORDER BY depart) AS codes
FROM user_logs WHERE userid IS NOT NULL AND depart IS NOT NULL
GROUP BY userid HAVING count(DISTINCT depart) > 1
"""


# ---------------------------------------------------------------- grades and funding

def grade_by_funding(logs: DataFrame) -> DataFrame:
    """Distinct students per funding type and grade '2'-'5'."""
    return (
        logs.where(F.col("namer_level").isin(*VALID_GRADES))
        .groupBy("name_osno", "namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
        .select(decode_funding("name_osno").alias("funding"), "namer_level", "student_count")
    )


GRADE_BY_FUNDING_SQL = f"""
SELECT {_FUNDING_SQL} AS funding, namer_level, count(DISTINCT userid)::BIGINT AS student_count
FROM user_logs WHERE namer_level IN ('2', '3', '4', '5') GROUP BY name_osno, namer_level
"""


def mean_activity_by_grade(logs: DataFrame) -> DataFrame:
    """Per grade '2'-'5': mean weekly events, mean submissions and distinct students."""
    return (
        logs.where(F.col("namer_level").isin(*VALID_GRADES))
        .groupBy("namer_level")
        .agg(
            F.avg("s_all").alias("mean_events"),
            F.avg("s_a_submission_status_viewed").alias("mean_submissions"),
            F.count_distinct("userid").alias("students"),
        )
    )


MEAN_ACTIVITY_BY_GRADE_SQL = """
SELECT namer_level, avg(s_all) AS mean_events, avg(s_a_submission_status_viewed)
       AS mean_submissions, count(DISTINCT userid)::BIGINT AS students
FROM user_logs WHERE namer_level IN ('2', '3', '4', '5') GROUP BY namer_level
"""


def ungraded_enrollments(logs: DataFrame) -> DataFrame:
    """Student-course pairs with no grade '2'-'5' on any row, with the other grade texts."""
    return (
        logs.where(_not_null("userid", "courseid"))
        .groupBy("userid", "courseid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("namer_level").isin(*VALID_GRADES)).alias("_valid"),
            sorted_distinct_join("namer_level").alias("other_grades"),
        )
        .where(F.col("_valid") == 0)
        .drop("_valid")
    )


UNGRADED_ENROLLMENTS_SQL = """
SELECT userid, courseid, count(*)::BIGINT AS n_rows,
       string_agg(DISTINCT namer_level, ', ' ORDER BY namer_level) AS other_grades
FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL
GROUP BY userid, courseid
HAVING count(*) FILTER (WHERE namer_level IN ('2', '3', '4', '5')) = 0
"""


def weekly_funding_activity(logs: DataFrame) -> DataFrame:
    """Per week and funding type: rows and the exact mean of ``s_all`` to two decimals."""
    return (
        logs.groupBy("num_week", "name_osno")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("s_all").alias("_s"),
             F.count("s_all").alias("_n"))
        .select(
            "num_week",
            decode_funding("name_osno").alias("funding"),
            "n_rows",
            mean_to_two_places("_s", "_n").alias("avg_s_all"),
        )
    )


WEEKLY_FUNDING_ACTIVITY_SQL = f"""
SELECT num_week, {_FUNDING_SQL} AS funding, count(*)::BIGINT AS n_rows,
       {round2_sql("sum(s_all)", "count(s_all)")} AS avg_s_all
FROM user_logs GROUP BY num_week, name_osno
"""


# ---------------------------------------------------------------- data quality

def grain_violations(logs: DataFrame) -> DataFrame:
    """(course, student, week) keys with more than one row, and how many rows differ.

    ``n_distinct`` counts distinct rows over all 22 columns with NULL equal to
    NULL (a struct of the columns is never NULL itself).
    """
    key = ["courseid", "userid", "num_week"]
    row = F.struct(*[F.col(c) for c in LOG_COLUMN_NAMES])
    rows = logs.where(_not_null(*key))
    # The three key columns find the few repeated keys; only their rows are compared whole.
    repeated = stored(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1"))
    return (
        rows.join(bounded_broadcast(repeated), key)
        .groupBy(*key, "n_rows").agg(F.count_distinct(row).alias("n_distinct"))
    )


GRAIN_VIOLATIONS_SQL = """
WITH k AS (SELECT courseid, userid, num_week, count(*) AS n_rows FROM user_logs
           WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
           GROUP BY 1, 2, 3 HAVING count(*) > 1),
d AS (SELECT courseid, userid, num_week, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM user_logs) u GROUP BY 1, 2, 3)
SELECT k.courseid, k.userid, k.num_week, k.n_rows::BIGINT AS n_rows,
       d.n_distinct::BIGINT AS n_distinct
FROM k JOIN d USING (courseid, userid, num_week)
"""


def decimal_comma_audit(logs: DataFrame) -> DataFrame:
    """How the five mean columns are written: NULL, comma, dot, integer or other.

    One pass over the logs computes all 25 counts; the five rows are then
    unfolded from that single row.
    """
    patterns = {
        "n_comma": r"^-?[0-9]+,[0-9]+\z",
        "n_dot": r"^-?[0-9]+\.[0-9]+\z",
        "n_integer": r"^-?[0-9]+\z",
    }
    aggs = []
    for c in AVG_COLUMNS:
        v = F.col(c)
        aggs.append(F.count_if(v.isNull()).alias(f"{c}__n_null"))
        for name, pattern in patterns.items():
            aggs.append(F.count_if(v.rlike(pattern)).alias(f"{c}__{name}"))
        matched = v.rlike(patterns["n_comma"]) | v.rlike(patterns["n_dot"]) | v.rlike(
            patterns["n_integer"])
        aggs.append(F.count_if(v.isNotNull() & ~matched).alias(f"{c}__n_other"))
    counts = logs.agg(*aggs)
    names = ["n_null", "n_comma", "n_dot", "n_integer", "n_other"]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{n}").alias(n) for n in names])
        for c in AVG_COLUMNS
    ])
    return counts.select(F.inline(rows))


DECIMAL_COMMA_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
  count(*) FILTER (WHERE regexp_full_match({c}, '-?[0-9]+,[0-9]+'))::BIGINT AS n_comma,
  count(*) FILTER (WHERE regexp_full_match({c}, '-?[0-9]+\\.[0-9]+'))::BIGINT AS n_dot,
  count(*) FILTER (WHERE regexp_full_match({c}, '-?[0-9]+'))::BIGINT AS n_integer,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '-?[0-9]+([.,][0-9]+)?'))::BIGINT
    AS n_other
FROM user_logs""" for c in AVG_COLUMNS
)


def avg_column_consistency(logs: DataFrame, tolerance: float = 0.005 + 1e-9) -> DataFrame:
    """Whether each ``*_avg`` text agrees with the counters it summarizes.

    For a student's course, the mean in week w is the counter's total over
    the pair's rows up to week w divided by the weeks since the pair's first
    week (the text is rounded to two decimals, hence ``tolerance``).  A
    disagreement points at a missing week
    or a corrected row.

    Rows that repeat the key, the counters and the means count once; the
    other columns play no part in the check, so they are not read.  Rows are
    dealt out by pair and sorted once, for this step and the running totals alike.

    One row per mean column: rows checked (key and mean present), rows that
    agree or disagree, rows whose mean is NULL and rows whose text is not a
    number, and the share that agrees.
    """
    keyed = logs.where(_not_null("userid", "courseid", "num_week")).select(
        "userid", "courseid", "num_week", *COUNTER_COLUMNS, *AVG_COLUMNS).repartition("userid", "courseid")
    repeats = Window.partitionBy(*keyed.columns).orderBy("num_week")
    keyed = keyed.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1")
    span = Window.partitionBy("userid", "courseid")
    upto = span.orderBy("num_week").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = (F.col("num_week") - F.min("num_week").over(span) + 1).cast("double")
    checked = keyed.select(
        *[F.col(c) for c in AVG_COLUMNS],
        *[(F.sum(c).over(upto) / weeks).alias(f"_exp_{c}") for c in COUNTER_COLUMNS],
    )
    aggs = []
    for counter, avg_col in zip(COUNTER_COLUMNS, AVG_COLUMNS):
        text = F.trim(F.translate(F.col(avg_col), ",", "."))
        value = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
        diff = F.abs(value - F.col(f"_exp_{counter}"))
        aggs += [
            F.count_if(value.isNotNull()).alias(f"{avg_col}__n_checked"),
            F.count_if(diff <= tolerance).alias(f"{avg_col}__n_agree"),
            F.count_if(diff > tolerance).alias(f"{avg_col}__n_disagree"),
            F.count_if(F.col(avg_col).isNull()).alias(f"{avg_col}__n_null"),
            F.count_if(F.col(avg_col).isNotNull() & value.isNull()).alias(
                f"{avg_col}__n_unparsable"),
        ]
    counts = checked.agg(*aggs)
    names = ["n_checked", "n_agree", "n_disagree", "n_null", "n_unparsable"]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{n}").alias(n) for n in names])
        for c in AVG_COLUMNS
    ])
    out = counts.select(F.inline(rows))
    return out.withColumn(
        "agree_share",
        F.when(F.col("n_checked") > 0, F.col("n_agree") / F.col("n_checked")),
    )


def course_grade_summary(logs: DataFrame) -> DataFrame:
    """Per course: students, graded students, students per grade and the exact mean grade.

    A student counts once per grade they hold in the course; the mean is over
    distinct (student, grade) pairs with grades '2'-'5', rounded to two
    decimals with halves to even, NULL when nobody is graded.
    """
    rows = logs.where(_not_null("courseid", "userid"))
    grade = F.when(F.col("namer_level").isin(*VALID_GRADES), F.col("namer_level"))
    per_student = rows.groupBy("courseid", "userid").agg(F.collect_set(grade).alias("_grades"))
    points = F.aggregate("_grades", F.lit(0), lambda total, g: total + g.cast("int"))
    return per_student.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.size("_grades") > 0).alias("graded_students"),
        *[F.count_if(F.array_contains("_grades", g)).alias(f"grade_{g}") for g in VALID_GRADES],
        F.sum(points).alias("_s"),
        F.sum(F.size("_grades")).alias("_n"),
    ).select(
        "courseid", "students", "graded_students", *[f"grade_{g}" for g in VALID_GRADES],
        mean_to_two_places("_s", F.nullif("_n", F.lit(0))).alias("avg_grade"),
    )


COURSE_GRADE_SUMMARY_SQL = f"""
WITH s AS (SELECT courseid, count(DISTINCT userid) AS students FROM user_logs
           WHERE courseid IS NOT NULL AND userid IS NOT NULL GROUP BY courseid),
g AS (SELECT DISTINCT courseid, userid, namer_level FROM user_logs
      WHERE courseid IS NOT NULL AND userid IS NOT NULL
        AND namer_level IN ('2', '3', '4', '5')),
p AS (SELECT courseid, count(DISTINCT userid) AS graded_students,
             count(*) FILTER (WHERE namer_level = '2') AS grade_2,
             count(*) FILTER (WHERE namer_level = '3') AS grade_3,
             count(*) FILTER (WHERE namer_level = '4') AS grade_4,
             count(*) FILTER (WHERE namer_level = '5') AS grade_5,
             sum(CAST(namer_level AS INTEGER)) AS s, count(*) AS n
      FROM g GROUP BY courseid)
SELECT s.courseid, s.students::BIGINT AS students,
       coalesce(p.graded_students, 0)::BIGINT AS graded_students,
       coalesce(p.grade_2, 0)::BIGINT AS grade_2, coalesce(p.grade_3, 0)::BIGINT AS grade_3,
       coalesce(p.grade_4, 0)::BIGINT AS grade_4, coalesce(p.grade_5, 0)::BIGINT AS grade_5,
       {round2_sql("p.s", "p.n")} AS avg_grade
FROM s LEFT JOIN p USING (courseid)
"""


def department_funding_mix(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: distinct students, by funding type, and the fee-paying share.

    A student with rows under both funding codes counts under each.
    """
    joined = with_department(
        logs.where(F.col("userid").isNotNull()).select("depart", "userid", "name_osno"),
        departments,
    )
    per_student = joined.groupBy("department_name", "userid").agg(
        F.max(F.col("name_osno") == F.lit("1")).alias("_state"),
        F.max(F.col("name_osno") == F.lit("2")).alias("_fee"),
    )
    return per_student.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("_state")).alias("state_funded"),
        F.count_if(F.col("_fee")).alias("fee_paying"),
    ).withColumn("fee_paying_share", F.col("fee_paying") / F.col("students"))


DEPARTMENT_FUNDING_MIX_SQL = f"""
SELECT d.department_name, count(DISTINCT l.userid)::BIGINT AS students,
       count(DISTINCT l.userid) FILTER (WHERE l.name_osno = '1')::BIGINT AS state_funded,
       count(DISTINCT l.userid) FILTER (WHERE l.name_osno = '2')::BIGINT AS fee_paying,
       count(DISTINCT l.userid) FILTER (WHERE l.name_osno = '2') / count(DISTINCT l.userid)
         AS fee_paying_share
FROM {_JOIN_SQL} WHERE l.userid IS NOT NULL GROUP BY d.department_name
"""
