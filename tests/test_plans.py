"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import os

import pytest

from conftest import sf_dir
from coursestats.plans import activity, reports


@pytest.fixture(scope="module")
def tables(spark):
    d = sf_dir("sf0.01")
    return (spark.read.parquet(os.path.join(d, "user_logs.parquet")),
            spark.read.parquet(os.path.join(d, "departments.parquet")))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_department_join_is_broadcast(tables):
    logs, depts = tables
    p = plan(reports.courses_per_department(logs, depts))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_top_one_does_not_sort_everything(tables):
    logs, _ = tables
    p = plan(reports.most_active_student(logs))
    assert "TakeOrderedAndProject" in p


def test_scan_reads_only_needed_columns(tables):
    logs, _ = tables
    p = plan(reports.weekly_avg_events(logs))
    scan = [line for line in p.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<num_week:int,s_all:int>" in line for line in scan), scan


def test_grade_filter_reaches_the_scan(tables):
    logs, depts = tables
    p = plan(reports.top_department_excellent(logs, depts))
    assert "PushedFilters: [IsNotNull(namer_level), EqualTo(namer_level,5)" in p


def test_no_python_in_report_plans(tables):
    logs, depts = tables
    for df in (reports.courses_per_department(logs, depts), activity.missing_weeks(logs),
               activity.top_students_per_department(logs, depts)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_per_department_limits_before_the_shuffle(tables):
    logs, depts = tables
    p = plan(activity.top_students_per_department(logs, depts))
    assert "WindowGroupLimit" in p


def _shuffle_inputs(node, found):
    """Collect, for every hash shuffle in the plan, the first operator below it."""
    name = node.nodeName()
    children = [node.children().apply(i) for i in range(node.children().size())]
    if name == "Exchange" and "hashpartitioning" in node.toString():
        below = children[0]
        while below.nodeName() in ("Project", "Filter") or below.nodeName().startswith(
                "WholeStageCodegen") or below.nodeName() == "InputAdapter":
            below = below.children().apply(0)
        found.append(below.nodeName())
    for child in children:
        _shuffle_inputs(child, found)
    return found


def _static_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


REPORTS_AND_ANALYTICS = [
    name for name in (
        "courses_per_department", "shared_course_count", "shared_course_departments",
        "grade_distribution", "most_active_student", "weekly_avg_events",
        "top_department_excellent", "peak_week_by_funding", "departments_per_course",
        "most_shared_course_avg_grade", "weekly_activity_by_department",
        "department_course_students", "grade_distribution_by_department",
        "top_students_per_department", "department_peak_week", "activity_rollup",
        "course_department_share", "course_weekly_engagement", "peak_week_per_course",
        "top_courses_by_activity", "week_over_week_change", "assessment_dates",
        "student_course_totals", "inactive_student_courses", "cumulative_activity",
        "missing_weeks", "student_department_changes", "grade_by_funding",
        "mean_activity_by_grade", "ungraded_enrollments", "weekly_funding_activity",
        "grain_violations", "course_grade_summary", "department_funding_mix",
    )
]


@pytest.mark.parametrize("name", REPORTS_AND_ANALYTICS)
def test_fact_rows_are_combined_before_every_shuffle(tables, name):
    logs, depts = tables
    fn = getattr(reports, name, None) or getattr(activity, name)
    n_args = fn.__code__.co_argcount - len(fn.__defaults__ or ())
    df = fn(logs, depts) if n_args == 2 else fn(logs)
    inputs = _shuffle_inputs(_static_plan(df), [])
    allowed = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit")
    assert inputs and all(n in allowed for n in inputs), inputs


def _find(node, name):
    if node.nodeName() == name:
        return node
    for i in range(node.children().size()):
        hit = _find(node.children().apply(i), name)
        if hit is not None:
            return hit
    return None


def _has_hash_shuffle(node) -> bool:
    """A hash shuffle on this side of the plan; small broadcast build sides are not looked into."""
    if node.nodeName() == "BroadcastExchange":
        return False
    if node.nodeName() == "Exchange" and "hashpartitioning" in node.toString():
        return True
    return any(_has_hash_shuffle(node.children().apply(i)) for i in range(node.children().size()))


def test_merge_passes_untouched_weeks_without_a_shuffle(spark, tables):
    from coursestats.plans import loading

    logs, _ = tables
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "export_lines.parquet"))
    merged = loading.merge_export_corrections(logs, lines)
    union = _find(_static_plan(merged), "Union")
    untouched = union.children().apply(0)
    assert not _has_hash_shuffle(untouched)
    assert any(_has_hash_shuffle(union.children().apply(i))
               for i in range(1, union.children().size()))


def test_distinct_rows_are_stored_without_a_shuffle(spark, tables):
    from coursestats.plans import loading

    logs = tables[0].limit(3000).unionByName(tables[0].limit(50))
    found = loading.dedupe_user_logs(logs)
    single = _find(_static_plan(loading.dedupe_user_logs(tables[0])), "Union").children().apply(0)
    assert not _has_hash_shuffle(single)
    want = sorted(map(repr, logs.distinct().collect()))
    assert sorted(map(repr, found.collect())) == want
    assert sorted(map(repr, loading.dedupe_user_logs(logs, max_repeated=0).collect())) == want


def _widest_shuffle(node) -> int:
    own = node.output().size() if node.nodeName() == "Exchange" else 0
    return max([own, *[_widest_shuffle(node.children().apply(i)) for i in range(node.children().size())]])


def test_pair_features_shuffle_rows_and_count_any_week(spark, tables):
    from pyspark.sql import functions as F

    from coursestats.plans import models

    assert _widest_shuffle(_static_plan(models.pair_features(tables[0]))) <= 16
    week = F.when(F.col("num_week") % 3 == 0, F.col("num_week") * 100 - 1500).otherwise(F.col("num_week"))
    logs = tables[0].withColumn("num_week", week)
    want = logs.where("userid IS NOT NULL AND courseid IS NOT NULL").groupBy("userid", "courseid").agg(
        F.count_distinct("num_week").cast("double").alias("weeks"))
    found = models.pair_features(logs).select("userid", "courseid", "weeks")
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


@pytest.mark.parametrize("name", ["enrollment_records", "avg_column_consistency", "student_activity_profiles"])
def test_rows_are_dealt_out_once_before_they_are_sorted_or_gathered(tables, name):
    from coursestats.plans import enrollments, models

    step = next(getattr(m, name) for m in (enrollments, activity, models) if hasattr(m, name))
    inputs = _shuffle_inputs(_static_plan(step(tables[0])), [])
    assert inputs[-1].startswith("Scan"), inputs


def test_export_batches_are_parsed_by_all_tasks(spark, monkeypatch):
    from coursestats.plans import loading
    from coursestats.streaming import exports
    from coursestats.workspace import Workspace

    seen, stage = [], loading.stage_parsed_lines
    monkeypatch.setattr(loading, "stage_parsed_lines", lambda lines: seen.append(lines) or stage(lines))
    ws = Workspace(spark)
    exports.create_batch_table(spark, ws.table("versions"), exports.versions_schema(), ws.new_location("versions"))
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "export_lines.parquet"))
    exports.store_export_batch(lines, ws.table("versions"), 0, ws)
    assert _has_hash_shuffle(_static_plan(seen[0]))
