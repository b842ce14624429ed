"""Weekly activity counters and running means, rolled up from raw portal events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.schema import COUNTER_COLUMNS

# The event type behind each weekly counter; s_all counts every event.
EVENT_TYPES = {
    "s_course_viewed": "view",
    "s_q_attempt_viewed": "click",
    "s_a_course_module_viewed": "signup",
    "s_a_submission_status_viewed": "purchase",
}
COURSES = 10


def weekly_log_rollup(events: DataFrame) -> DataFrame:
    """One row per course, student and ISO week with events: five counters and their means so far.

    ``events`` has event_id, ts, user_id, event_type and props, a JSON object whose
    integer ``k`` gives the course.  Rows without a course, student or time are left out.
    An event delivered more than once counts once.  A mean divides the sum so far by the
    calendar weeks since the pair's first one, weeks without events included.

    Deliveries are combined per event first, which also spreads a course or student with
    a large share of all events; the window sees one row per pair and week.
    """
    week_start = F.date_trunc("week", "ts").cast("date")
    known = events.select(
        F.pmod(F.from_json("props", "k bigint")["k"], F.lit(COURSES)).cast("int").alias("courseid"),
        F.col("user_id").cast("long").alias("userid"),
        week_start.alias("week_start"), "event_id", "event_type",
    ).where("courseid IS NOT NULL AND userid IS NOT NULL AND week_start IS NOT NULL")
    pair_week = ["courseid", "userid", "week_start"]
    once = known.groupBy(*pair_week, "event_id").agg(*[
        F.max(F.when(F.col("event_type") == kind, 1).otherwise(0)).alias(counter)
        for counter, kind in EVENT_TYPES.items()])
    weekly = once.groupBy(*pair_week).agg(
        F.count(F.lit(1)).alias("s_all"), *[F.sum(c).alias(c) for c in EVENT_TYPES])
    pair = Window.partitionBy("courseid", "userid").orderBy("week_start")
    weeks = F.datediff("week_start", F.first("week_start").over(pair)) / 7 + 1
    # The Thursday of an ISO week lies in the week's year.
    return weekly.select(
        "courseid", "userid",
        F.year(F.date_add("week_start", 3)).alias("year"),
        F.weekofyear("week_start").alias("num_week"),
        *[column for c in COUNTER_COLUMNS
          for column in (F.col(c), (F.sum(c).over(pair) / weeks).alias(f"{c}_avg"))])


_COUNTS = ", ".join(f"count(DISTINCT event_id) FILTER (WHERE event_type = '{kind}')::BIGINT AS {counter}"
                    for counter, kind in EVENT_TYPES.items())
_MEANS = ", ".join(
    f"{c}, (SELECT sum(p.{c}) FROM weekly p WHERE p.courseid = w.courseid AND p.userid = w.userid"
    f" AND p.monday <= w.monday) / weeks AS {c}_avg" for c in COUNTER_COLUMNS)

WEEKLY_LOG_ROLLUP_SQL = f"""WITH known AS (
  SELECT (TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) % 10)::INTEGER AS courseid, user_id::BIGINT AS userid,
         date_trunc('week', ts)::DATE AS monday, event_id, event_type
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND json_extract_string(props, '$.k') IS NOT NULL),
weekly AS (SELECT courseid, userid, monday, count(DISTINCT event_id)::BIGINT AS s_all, {_COUNTS}
           FROM known GROUP BY ALL),
w AS (SELECT *, (monday - min(monday) OVER (PARTITION BY courseid, userid)) / 7.0 + 1 AS weeks FROM weekly)
SELECT courseid, userid, isoyear(monday)::INTEGER AS year, week(monday)::INTEGER AS num_week, {_MEANS} FROM w
"""
