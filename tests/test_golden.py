"""The notebook reports on a small hand-made table whose answers are worked out by hand.

The rows are made up for the test.  They cover ties, NULL measures, orphan
and zero-padded department codes, two departments with one name and a
department without logs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coursestats.plans import reports
from coursestats.schema import DEPARTMENTS_SCHEMA, LOG_COLUMN_NAMES, user_logs_schema

DEPARTMENTS = [(1, "АиМ"), (2, "АСК"), (3, "Биол."), (4, "CS"), (5, "ГЕО"), (6, "Биол.")]

# courseid, userid, num_week, s_all, s_all_avg, s_course_viewed, s_q_attempt_viewed,
# namer_level, depart, name_osno; the other twelve columns are NULL.
LOG_ROWS = [
    (10, 100, 6, 10, "10,0", 4, 2, "5", "1", "1"),
    (10, 100, 7, 30, "20,0", 8, 6, "5", "1", "1"),
    (10, 100, 8, 5, "15,0", 1, 0, "5", "1", "1"),
    (10, 101, 7, 21, "10,5", 5, 3, "2", "2", "2"),
    (10, 102, 7, 9, "4.5", 3, 1, "4", "4", "1"),
    (20, 100, 7, 12, "6,0", 2, 2, "4", "01", "1"),
    (20, 103, 6, 7, "7", 1, 1, "5", "1", "2"),
    (30, 104, 7, 16, "8,0", 6, 4, "2", "3", "2"),
    (30, 105, 6, 3, "3,0", 1, 0, "3", "99", "1"),
    (40, 106, 8, None, None, None, None, "pass", None, "3"),
    (50, 101, 7, 2, "1,0", 0, 0, "3", "6", "3"),
]
_SHOWN = ["courseid", "userid", "num_week", "s_all", "s_all_avg", "s_course_viewed",
          "s_q_attempt_viewed", "namer_level", "depart", "name_osno"]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [tuple(dict(zip(_SHOWN, r)).get(c) for c in LOG_COLUMN_NAMES) for r in LOG_ROWS]
    logs = spark.createDataFrame(rows, user_logs_schema())
    depts = spark.createDataFrame(DEPARTMENTS, DEPARTMENTS_SCHEMA)
    return logs, depts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_audit(tables):
    logs, depts = tables
    assert sorted(rows(reports.load_audit(logs, depts))) == [
        ("Departments loaded:", 6), ("User logs updated:", 10)]


def test_enriched_preview_is_a_part_of_the_view(tables):
    logs, depts = tables
    got = rows(reports.enriched_preview(logs, depts))
    assert len(got) == 10
    view = rows(reports.enriched_logs(logs, depts))
    full = [(r[1], r[0], {"1": "АиМ", "01": "АиМ", "2": "АСК", "3": "Биол.", "4": "CS",
                          "6": "Биол."}.get(r[8])) for r in LOG_ROWS]
    for row in set(got):
        assert got.count(row) <= full.count(row)
    assert len(view) == 11


def test_average_activity(tables):
    logs, _ = tables
    assert rows(reports.average_activity(logs))[0][0] == pytest.approx(8.5)


def test_avg_columns_preview(tables):
    logs, _ = tables
    df = reports.avg_columns_preview(logs)
    assert len(df.collect()) == 10
    assert all(t == "double" for _, t in df.dtypes)


def test_department_count_compares_text(tables):
    logs, _ = tables
    assert rows(reports.department_count(logs)) == [(7,)]


def test_courses_per_department(tables):
    logs, depts = tables
    assert rows(reports.courses_per_department(logs, depts)) == [
        ("АиМ", 2), ("Биол.", 2), ("CS", 1), ("АСК", 1)]


def test_top_department_by_courses(tables):
    logs, depts = tables
    assert rows(reports.top_department_by_courses(logs, depts)) == [("АиМ", 2)]


def test_shared_course_count(tables):
    logs, _ = tables
    assert rows(reports.shared_course_count(logs)) == [(2,)]


def test_shared_course_departments(tables):
    logs, depts = tables
    assert rows(reports.shared_course_departments(logs, depts)) == [(10, "CS, АСК, АиМ")]


def test_grade_distribution(tables):
    logs, _ = tables
    assert rows(reports.grade_distribution(logs)) == [("2", 2), ("3", 2), ("4", 2), ("5", 2)]


def test_most_active_student_ignores_null_total(tables):
    logs, _ = tables
    assert rows(reports.most_active_student(logs)) == [(100, 57)]


def test_weekly_avg_events(tables):
    logs, _ = tables
    assert rows(reports.weekly_avg_events(logs)) == [(6, 6.67), (7, 15.0), (8, 5.0)]


def test_top_department_excellent(tables):
    logs, depts = tables
    assert rows(reports.top_department_excellent(logs, depts)) == [("АиМ", 2)]


def test_top_department_failing_breaks_ties_by_name(tables):
    logs, depts = tables
    assert rows(reports.top_department_failing(logs, depts)) == [("АСК", 1)]


def test_peak_week_by_funding(tables):
    logs, _ = tables
    assert sorted(rows(reports.peak_week_by_funding(logs))) == sorted([
        ("бюджет", 7, 17.0, 4.33, 3.0), ("контракт", 7, 18.5, 5.5, 3.5), ("3", 7, 2.0, 0.0, 0.0)])


def test_departments_per_course(tables):
    logs, _ = tables
    assert sorted(rows(reports.departments_per_course(logs))) == [
        (10, 3), (20, 2), (30, 2), (40, 0), (50, 1)]


def test_most_shared_course_avg_grade_counts_students_once(tables):
    logs, _ = tables
    assert rows(reports.most_shared_course_avg_grade(logs)) == [(10, 3, 3.67)]


def test_reports_on_empty_tables(tables, spark):
    logs, depts = tables
    empty = logs.where(F.lit(False))
    assert rows(reports.most_active_student(empty)) == []
    assert rows(reports.department_count(empty)) == [(0,)]
    assert rows(reports.shared_course_count(empty)) == [(0,)]
    assert rows(reports.top_department_by_courses(empty, depts)) == []
    assert rows(reports.peak_week_by_funding(empty)) == []
