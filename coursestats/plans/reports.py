"""The portal's reporting questions, one function per report.

``logs`` is the activity table (22 columns, ``depart`` as text, the five
``*_avg`` columns as decimal-comma text) and ``departments`` the dimension
(``id``, ``department_name``).  Every function returns a lazy DataFrame and
never collects.  Ties are always broken by the group key so that answers do
not depend on partitioning, and NULL measures always rank last.

Each ``*_SQL`` constant states the same result in SQL over views named
``user_logs`` and ``departments``; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.functions.numbers import decimal_comma_number, mean_to_two_places
from coursestats.functions.text import decode_funding, sorted_distinct_join
from coursestats.operators.aggregates import top_k
from coursestats.operators.joins import (
    depart_key,
    enriched_logs,
    rows_of_top_group,
    with_department,
)
from coursestats.schema import (
    AVG_COLUMNS,
    DEPARTMENTS_LOADED,
    EXCELLENT_GRADE,
    FAILING_GRADE,
    USER_LOGS_UPDATED,
    VALID_GRADES,
)

# Exact two-decimal rounding, halves to even, of a non-negative sum s over a count n.
_ROUND2 = (
    "CASE WHEN {n} > 0 THEN ((100 * {s}) // {n} + CASE WHEN 2 * ((100 * {s}) % {n}) > {n} "
    "OR (2 * ((100 * {s}) % {n}) = {n} AND ((100 * {s}) // {n}) % 2 = 1) THEN 1 ELSE 0 END)"
    " / 100.0 END"
)


def round2_sql(s: str, n: str) -> str:
    """SQL for the exact half-even two-decimal mean of sum ``s`` over count ``n``."""
    return _ROUND2.format(s=s, n=n)


# ---------------------------------------------------------------- load checks

def load_audit(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """The two load counts: departments loaded, and log rows with a department key.

    Log rows count when ``depart`` reads as an integer, whether or not that
    department exists.
    """
    n_depts = departments.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(DEPARTMENTS_LOADED).alias("info"), "n_rows"
    )
    n_logs = logs.agg(F.count(depart_key("depart")).alias("n_rows")).select(
        F.lit(USER_LOGS_UPDATED).alias("info"), "n_rows"
    )
    return n_depts.unionByName(n_logs)


LOAD_AUDIT_SQL = f"""
SELECT '{DEPARTMENTS_LOADED}' AS info, count(*)::BIGINT AS n_rows FROM departments
UNION ALL
SELECT '{USER_LOGS_UPDATED}', count(TRY_CAST(depart AS INTEGER))::BIGINT FROM user_logs
"""


def enriched_preview(logs: DataFrame, departments: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the enriched view, to check the department join by eye."""
    return enriched_logs(logs, departments).limit(n)


def average_activity(logs: DataFrame) -> DataFrame:
    """Mean of ``s_all_avg`` read as a decimal-comma number, over all non-NULL rows."""
    return logs.agg(
        F.avg(decimal_comma_number("s_all_avg", "s_all_avg")).alias("average_activity")
    )


AVERAGE_ACTIVITY_SQL = """
SELECT avg(CAST(replace(trim(s_all_avg), ',', '.') AS DOUBLE)) AS average_activity
FROM user_logs
"""


def avg_columns_preview(logs: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the five mean columns converted to numbers."""
    return logs.select(
        *[decimal_comma_number(c, c).alias(c) for c in AVG_COLUMNS]
    ).limit(n)


# ---------------------------------------------------------------- departments

def department_count(logs: DataFrame) -> DataFrame:
    """Distinct non-NULL department codes as exact text ('07' and '7' differ)."""
    return logs.agg(F.count_distinct("depart").alias("department_count"))


DEPARTMENT_COUNT_SQL = """
SELECT count(DISTINCT depart)::BIGINT AS department_count FROM user_logs
"""


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct courses per department name, largest first; equal names merge."""
    joined = with_department(logs.select("courseid", "depart"), departments)
    return (
        joined.groupBy("department_name")
        .agg(F.count_distinct("courseid").alias("course_count"))
        .orderBy(F.desc("course_count"), F.asc("department_name"))
    )


COURSES_PER_DEPARTMENT_SQL = """
SELECT d.department_name, count(DISTINCT l.courseid)::BIGINT AS course_count
FROM user_logs l JOIN departments d ON TRY_CAST(l.depart AS INTEGER) = d.id
GROUP BY d.department_name
ORDER BY course_count DESC, d.department_name
"""


def top_department_by_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """The department name with the most distinct courses; ties to the smallest name."""
    per_dept = courses_per_department(logs, departments)
    return top_k(per_dept, [F.desc("course_count"), F.asc("department_name")], 1)


TOP_DEPARTMENT_BY_COURSES_SQL = COURSES_PER_DEPARTMENT_SQL + "LIMIT 1\n"


def shared_course_count(logs: DataFrame) -> DataFrame:
    """Courses whose rows carry more than one distinct integer department key."""
    per_course = logs.groupBy("courseid").agg(
        F.count_distinct(depart_key("depart")).alias("_n")
    )
    return per_course.agg(F.count_if(F.col("_n") > 1).alias("shared_course_count"))


SHARED_COURSE_COUNT_SQL = """
SELECT count(*)::BIGINT AS shared_course_count FROM (
  SELECT courseid FROM user_logs GROUP BY courseid
  HAVING count(DISTINCT TRY_CAST(depart AS INTEGER)) > 1
) t
"""


def shared_course_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Courses joined to more than one department id, with their department names.

    Both sets per course are bounded by the dimension, so they are collected
    in one aggregation (one shuffle) instead of two distinct counts.
    """
    joined = with_department(
        logs.select("courseid", "depart"), departments, name_only=False
    )
    return (
        joined.groupBy("courseid")
        .agg(
            F.size(F.collect_set("dept_id")).alias("_n_ids"),
            sorted_distinct_join("department_name").alias("departments"),
        )
        .where(F.col("_n_ids") > 1)
        .select("courseid", "departments")
        .orderBy(F.asc_nulls_last("courseid"))
    )


SHARED_COURSE_DEPARTMENTS_SQL = """
SELECT l.courseid,
       string_agg(DISTINCT d.department_name, ', ' ORDER BY d.department_name) AS departments
FROM user_logs l JOIN departments d ON TRY_CAST(l.depart AS INTEGER) = d.id
GROUP BY l.courseid
HAVING count(DISTINCT d.id) > 1
ORDER BY l.courseid NULLS LAST
"""


def departments_per_course(logs: DataFrame) -> DataFrame:
    """Distinct department codes (exact text) per course; NULL course forms a group."""
    return logs.groupBy("courseid").agg(F.count_distinct("depart").alias("department_count"))


DEPARTMENTS_PER_COURSE_SQL = """
SELECT courseid, count(DISTINCT depart)::BIGINT AS department_count
FROM user_logs GROUP BY courseid
"""


# ---------------------------------------------------------------- grades

def grade_distribution(logs: DataFrame) -> DataFrame:
    """Distinct students per grade '2'-'5'; a student counts under every grade they hold."""
    return (
        logs.where(F.col("namer_level").isin(*VALID_GRADES))
        .groupBy("namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
        .orderBy("namer_level")
    )


GRADE_DISTRIBUTION_SQL = """
SELECT namer_level, count(DISTINCT userid)::BIGINT AS student_count
FROM user_logs WHERE namer_level IN ('2', '3', '4', '5')
GROUP BY namer_level ORDER BY namer_level
"""


def top_department_by_grade(logs: DataFrame, departments: DataFrame, grade: str) -> DataFrame:
    """The department name with the most distinct students holding ``grade`` there."""
    graded = logs.where(F.col("namer_level") == F.lit(grade)).select("userid", "depart")
    per_dept = (
        with_department(graded, departments)
        .groupBy("department_name")
        .agg(F.count_distinct("userid").alias("student_count"))
    )
    return top_k(per_dept, [F.desc("student_count"), F.asc("department_name")], 1)


def top_department_excellent(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """The department with the most distinct students holding an excellent grade."""
    return top_department_by_grade(logs, departments, EXCELLENT_GRADE)


def top_department_failing(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """The department with the most distinct students holding a failing grade."""
    return top_department_by_grade(logs, departments, FAILING_GRADE)


_TOP_DEPARTMENT_BY_GRADE_SQL = """
SELECT d.department_name, count(DISTINCT l.userid)::BIGINT AS student_count
FROM user_logs l JOIN departments d ON TRY_CAST(l.depart AS INTEGER) = d.id
WHERE l.namer_level = '{grade}'
GROUP BY d.department_name
ORDER BY student_count DESC, d.department_name
LIMIT 1
"""
TOP_DEPARTMENT_EXCELLENT_SQL = _TOP_DEPARTMENT_BY_GRADE_SQL.format(grade=EXCELLENT_GRADE)
TOP_DEPARTMENT_FAILING_SQL = _TOP_DEPARTMENT_BY_GRADE_SQL.format(grade=FAILING_GRADE)


def most_shared_course_avg_grade(logs: DataFrame) -> DataFrame:
    """Mean grade in the course spanning the most department codes.

    The course with the most distinct ``depart`` texts wins, ties to the
    smallest id.  Its grade is the exact mean over distinct (student, grade)
    pairs with grades '2'-'5', so a student graded once but seen in many
    weeks counts once; rounded to two decimals, halves to even.
    """
    per_course = departments_per_course(logs)
    top = top_k(per_course, [F.desc_nulls_last("department_count"),
                             F.asc_nulls_last("courseid")], 1)
    pairs = (
        logs.where(F.col("userid").isNotNull() & F.col("namer_level").isin(*VALID_GRADES))
        .join(F.broadcast(top.select("courseid")),
              logs["courseid"].eqNullSafe(top["courseid"]), "left_semi")
        .select("courseid", "userid", "namer_level")
        .distinct()
    )
    grades = pairs.groupBy("courseid").agg(
        F.sum(F.col("namer_level").cast("int")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return (
        top.join(grades, top["courseid"].eqNullSafe(grades["courseid"]), "left")
        .select(
            top["courseid"],
            top["department_count"],
            mean_to_two_places(grades["_s"], grades["_n"]).alias("avg_grade"),
        )
    )


MOST_SHARED_COURSE_AVG_GRADE_SQL = """
WITH top AS (
  SELECT courseid, count(DISTINCT depart)::BIGINT AS department_count
  FROM user_logs GROUP BY courseid
  ORDER BY department_count DESC NULLS LAST, courseid NULLS LAST LIMIT 1
), pairs AS (
  SELECT DISTINCT l.userid, l.namer_level FROM user_logs l, top
  WHERE l.courseid IS NOT DISTINCT FROM top.courseid
    AND l.userid IS NOT NULL AND l.namer_level IN ('2', '3', '4', '5')
), g AS (
  SELECT sum(CAST(namer_level AS INTEGER)) AS s, count(*) AS n FROM pairs
)
SELECT top.courseid, top.department_count, """ + round2_sql("g.s", "g.n") + """ AS avg_grade
FROM top, g
"""


# ---------------------------------------------------------------- activity

def most_active_student(logs: DataFrame) -> DataFrame:
    """The student with the largest total ``s_all``; NULL totals last, ties to the smallest id."""
    totals = logs.groupBy("userid").agg(F.sum("s_all").cast("long").alias("total_logs"))
    return top_k(totals, [F.desc_nulls_last("total_logs"), F.asc_nulls_last("userid")], 1)


MOST_ACTIVE_STUDENT_SQL = """
SELECT userid, sum(s_all)::BIGINT AS total_logs FROM user_logs
GROUP BY userid ORDER BY total_logs DESC NULLS LAST, userid NULLS LAST LIMIT 1
"""


def weekly_avg_events(logs: DataFrame) -> DataFrame:
    """Mean ``s_all`` per row in each week, exact and rounded half-even to two decimals."""
    return (
        logs.groupBy("num_week")
        .agg(F.sum("s_all").alias("_s"), F.count("s_all").alias("_n"))
        .select("num_week", mean_to_two_places("_s", "_n").alias("avg_events"))
        .orderBy(F.asc_nulls_last("num_week"))
    )


WEEKLY_AVG_EVENTS_SQL = """
SELECT num_week, """ + round2_sql("sum(s_all)", "count(s_all)") + """ AS avg_events
FROM user_logs GROUP BY num_week ORDER BY num_week NULLS LAST
"""


def peak_week(logs: DataFrame) -> DataFrame:
    """One row: the week with the largest total ``s_all`` (NULL totals last, ties to the smallest)."""
    weekly = logs.groupBy("num_week").agg(F.sum("s_all").alias("events"))
    return top_k(weekly, [F.desc_nulls_last("events"), F.asc_nulls_last("num_week")], 1)


def peak_week_by_funding(logs: DataFrame) -> DataFrame:
    """In the peak week, the mean of three counters per funding type.

    The logs are read twice: once to find the peak week and once for its
    rows, which a one-row broadcast semi-join selects without a shuffle.  If
    the peak is the NULL week the result is empty.
    """
    top = peak_week(logs).where(F.col("num_week").isNotNull())
    rows = rows_of_top_group(logs, top, "num_week")
    sums = []
    for c in ("s_all", "s_course_viewed", "s_q_attempt_viewed"):
        sums += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    per_funding = rows.groupBy("name_osno", "num_week").agg(*sums)
    return per_funding.select(
        decode_funding("name_osno").alias("name_osno"),
        F.col("num_week").alias("week_number"),
        *[mean_to_two_places(f"_s_{c}", f"_n_{c}").alias(f"avg_{c}")
          for c in ("s_all", "s_course_viewed", "s_q_attempt_viewed")],
    )


PEAK_WEEK_BY_FUNDING_SQL = """
WITH peak AS (
  SELECT num_week FROM user_logs GROUP BY num_week
  ORDER BY sum(s_all) DESC NULLS LAST, num_week NULLS LAST LIMIT 1
)
SELECT CASE WHEN l.name_osno = '1' THEN 'бюджет' WHEN l.name_osno = '2' THEN 'контракт'
            ELSE l.name_osno END AS name_osno,
       l.num_week AS week_number,
       """ + round2_sql("sum(l.s_all)", "count(l.s_all)") + """ AS avg_s_all,
       """ + round2_sql("sum(l.s_course_viewed)", "count(l.s_course_viewed)") + """ AS avg_s_course_viewed,
       """ + round2_sql("sum(l.s_q_attempt_viewed)", "count(l.s_q_attempt_viewed)") + """ AS avg_s_q_attempt_viewed
FROM user_logs l JOIN peak ON l.num_week = peak.num_week
GROUP BY l.name_osno, l.num_week
"""
