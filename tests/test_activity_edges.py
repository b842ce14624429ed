"""Window-based analytics on a tiny hand-made table: gaps, NULL-only weeks and repeats.

The rows are made up for the test.
"""

from __future__ import annotations

import pytest

from coursestats.plans import activity
from coursestats.schema import LOG_COLUMN_NAMES, user_logs_schema

# (courseid, userid, num_week, s_all); other columns NULL.
ROWS = [
    (1, 10, 6, 5),
    (1, 10, 6, 5),      # exact repeat
    (1, 10, 8, None),   # week with no events
    (1, 10, 11, 2),
    (1, 11, 7, 4),
    (2, 10, 6, 1),
    (None, 12, 6, 9),
    (1, None, 6, 3),
]


@pytest.fixture(scope="module")
def logs(spark):
    full = [tuple(dict(zip(["courseid", "userid", "num_week", "s_all"], r)).get(c)
                  for c in LOG_COLUMN_NAMES) for r in ROWS]
    return spark.createDataFrame(full, user_logs_schema())


def test_missing_weeks_inside_span(logs):
    got = sorted(tuple(r) for r in activity.missing_weeks(logs).collect())
    assert got == [(10, 1, 7), (10, 1, 9), (10, 1, 10)]


def test_cumulative_counts_repeats_and_null_weeks(logs):
    got = sorted(tuple(r) for r in activity.cumulative_activity(logs).collect())
    assert got == [(10, 1, 6, 10, 10), (10, 1, 8, 0, 10), (10, 1, 11, 2, 12),
                   (10, 2, 6, 1, 1), (11, 1, 7, 4, 4)]


def test_week_over_week_needs_the_previous_calendar_week(logs):
    got = sorted(tuple(r) for r in activity.week_over_week_change(logs).collect())
    assert got == [(1, 6, 13, None, None), (1, 7, 4, 13, -9), (1, 8, None, 4, None),
                   (1, 11, 2, None, None), (2, 6, 1, None, None)]


def test_peak_week_per_course_skips_null_weeks(logs):
    got = sorted(tuple(r) for r in activity.peak_week_per_course(logs).collect())
    assert got == [(1, 6, 13), (2, 6, 1)]


def test_inactive_pairs(logs):
    got = sorted(tuple(r) for r in activity.inactive_student_courses(logs).collect())
    assert got == []


def test_grain_violations_counts_distinct_rows(logs):
    got = sorted(tuple(r) for r in activity.grain_violations(logs).collect())
    assert got == [(1, 10, 6, 2, 1)]


def test_rollup_has_a_grand_total_without_any_joined_row(spark):
    logs = spark.createDataFrame([], "depart string, courseid int, s_all int")
    departments = spark.createDataFrame([(1, "A")], "id long, department_name string")
    rows = activity.activity_rollup(logs, departments).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None)]
