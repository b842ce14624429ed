"""Properties that must hold whatever the data: row counts, bounds, idempotence, layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from compare import assert_same_rows, spark_rows
from coursestats.operators.joins import enriched_logs
from coursestats.plans import activity, loading, reports


@pytest.fixture(scope="module")
def tables(spark):
    d = sf_dir("sf0.01")
    return (spark.read.parquet(os.path.join(d, "user_logs.parquet")),
            spark.read.parquet(os.path.join(d, "departments.parquet")))


def test_view_keeps_every_log_row(tables):
    logs, depts = tables
    assert enriched_logs(logs, depts).count() == logs.count()


def test_shared_count_bounds_the_listing(tables):
    logs, depts = tables
    n = reports.shared_course_count(logs).first()[0]
    assert n >= reports.shared_course_departments(logs, depts).count()


def test_depart_id_is_added_once(tables):
    logs, _ = tables
    once = loading.add_depart_id(logs)
    assert loading.add_depart_id(once).columns == once.columns
    assert once.columns[-1] == "depart_id"


def test_dedupe_is_idempotent(tables):
    logs, _ = tables
    once = loading.dedupe_user_logs(logs)
    assert loading.dedupe_user_logs(once).count() == once.count()


REPORTS = [
    ("courses_per_department", lambda l, d: reports.courses_per_department(l, d)),
    ("most_active_student", lambda l, d: reports.most_active_student(l)),
    ("weekly_avg_events", lambda l, d: reports.weekly_avg_events(l)),
    ("top_department_failing", lambda l, d: reports.top_department_failing(l, d)),
    ("peak_week_by_funding", lambda l, d: reports.peak_week_by_funding(l)),
    ("most_shared_course_avg_grade", lambda l, d: reports.most_shared_course_avg_grade(l)),
    ("top_students_per_department", lambda l, d: activity.top_students_per_department(l, d)),
    ("department_peak_week", lambda l, d: activity.department_peak_week(l, d)),
    ("missing_weeks", lambda l, d: activity.missing_weeks(l)),
]


@pytest.mark.parametrize("name,report", REPORTS, ids=[n for n, _ in REPORTS])
def test_results_do_not_depend_on_layout(tables, name, report):
    logs, depts = tables
    shuffled = logs.repartition(7).orderBy(F.rand(seed=3))
    assert_same_rows(spark_rows(report(shuffled, depts)), spark_rows(report(logs, depts)))
