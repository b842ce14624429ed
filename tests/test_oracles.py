"""Every job whose result SQL can state, compared with DuckDB running that SQL on the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, sf_dir
from compare import assert_same_rows, duckdb_rows, spark_rows
from coursestats import jobs
from coursestats.plans import activity, enrollments, history, loading, reports, rollup

SQL_MODULES = [reports, activity, loading, history, rollup, enrollments]
# Jobs whose SQL depends only on small inputs run at the larger size too.
JOB_NAMES = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and any(hasattr(m, name.upper() + "_SQL") for m in SQL_MODULES)
)


def _sql(name: str) -> str:
    for m in SQL_MODULES:
        if hasattr(m, name.upper() + "_SQL"):
            return getattr(m, name.upper() + "_SQL")
    raise KeyError(name)


def test_every_job_with_sql_is_covered():
    assert len(JOB_NAMES) >= 50


# Previews may return any ten rows, so only their shape is compared elsewhere.
PREVIEWS = {"enriched_preview", "avg_columns_preview"}


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_result_sql(spark, name):
    data_dir = sf_dir("sf0.01")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(_sql(name), data_dir)
    assert_same_rows(got, want, tol=1e-9)


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if n not in PREVIEWS])
def test_job_matches_result_sql_on_odd_rows(spark, name):
    data_dir = os.path.join(data_root(), "odd")
    if not os.path.exists(os.path.join(data_dir, "user_logs.parquet")):
        pytest.skip("no odd tables")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(_sql(name), data_dir)
    assert_same_rows(got, want, tol=1e-9)


ORDERED = ["courses_per_department", "shared_course_departments", "grade_distribution",
           "weekly_avg_events"]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_reports_keep_their_order(spark, name):
    data_dir = sf_dir("sf0.001")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duckdb_rows(_sql(name), data_dir)
    assert_same_rows(got, want, ordered=True)
