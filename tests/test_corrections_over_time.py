"""Revisions of exported rows, and reports kept current while corrections are merged."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from coursestats.operators.tables import replace_table
from coursestats.plans import course_reports, history, loading, pipelines
from coursestats.schema import LOG_COLUMN_NAMES, user_logs_schema
from coursestats.workspace import Workspace

DAYS = [dt.datetime(2026, 5, day) for day in range(1, 8)]


def log_row(course, user, week, events, grade=None):
    row = dict.fromkeys(LOG_COLUMN_NAMES)
    row |= {"courseid": course, "userid": user, "num_week": week, "s_all": events, "namer_level": grade}
    return tuple(row.values())


def export_lines(spark, files):
    """Lines of made-up export files: {name: (time, [(course, user, week, events), ...])}."""
    lines = []
    for name, (time, rows) in files.items():
        lines.append((name, 1, time, ",".join(LOG_COLUMN_NAMES)))
        for i, row in enumerate(rows, 2):
            fields = ["" if v is None else str(v) for v in log_row(*row)]
            lines.append((name, i, time, ",".join(fields)))
    return spark.createDataFrame(lines, "file_name string, line_no long, exported_at timestamp_ntz, line string")


def test_revisions_follow_the_values_over_time(spark):
    """A re-export starts nothing, a return to older values does, and arrival order is irrelevant."""
    versions = [("d", 5, 3), ("a", 0, 1), ("b", 1, 1), ("c", 3, 2), ("e", 6, 1), ("a2", 0, 9)]
    rows = [(*log_row(1, 2, 20, events), name, 7, DAYS[day]) for name, day, events in versions]
    rows += [(*log_row(1, 2, 20, 5), "b", 6, DAYS[1]), (*log_row(1, None, 20, 5), "b", 8, DAYS[1])]
    schema = user_logs_schema().add("file_name", "string").add("line_no", "long").add("exported_at", "timestamp_ntz")
    found = history.export_revisions(spark.createDataFrame(rows, schema)).orderBy("revision").collect()
    assert [(r.revision, r.s_all, r.valid_from, r.valid_to) for r in found] == [
        (1, 9, DAYS[0], DAYS[1]), (2, 1, DAYS[1], DAYS[3]), (3, 2, DAYS[3], DAYS[5]),
        (4, 3, DAYS[5], DAYS[6]), (5, 1, DAYS[6], None)]
    asked = [DAYS[0] - dt.timedelta(1), DAYS[0], DAYS[2], DAYS[6]]
    known = history.rows_as_of(history.export_revisions(spark.createDataFrame(rows, schema)), asked)
    assert {(r.as_of, r.s_all) for r in known.collect()} == {(DAYS[0], 9), (DAYS[2], 1), (DAYS[6], 1)}


FILES = {
    "one": (DAYS[0], [(1, 1, 5, 10), (1, 2, 5, 1), (2, 1, 6, 4)]),
    "two": (DAYS[1], [(1, 1, 5, 2), (1, 3, 7, 3), (1, 9, None, 2)]),
    "bad": (DAYS[2], [(1, 1, 5, "x")]),
    "three": (DAYS[3], [(1, 1, 5, 7), (2, 1, 8, None)]),
}


@pytest.mark.parametrize("managed", [False, True])
@pytest.mark.parametrize("order", [["one", "two", "bad", "three"], ["three", "one", "bad", "two", "one"]])
def test_course_report_stays_current(spark, managed, order, monkeypatch):
    """Equals a full recomputation after merges in any order, also when a run stops in between."""
    ws = Workspace(spark)
    logs, ledger = ws.table("user_logs"), ws.table("merged")
    first = spark.createDataFrame(
        [log_row(1, 1, 5, 3), log_row(1, 4, 9, 8), log_row(3, 1, 4, None), log_row(None, 1, 4, 6)], user_logs_schema())
    if managed:
        first.write.saveAsTable(logs)
    else:
        replace_table(first, logs, ws.new_location("user_logs"))
    course_reports.update_course_reports(spark, export_lines(spark, {}), logs, ledger, ws)
    for i, name in enumerate(order):
        lines = export_lines(spark, {name: FILES[name]})
        if i == 1:
            with monkeypatch.context() as stop:
                stop.setattr(course_reports, "upsert_partitions", lambda *args: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    course_reports.update_course_reports(spark, lines, logs, ledger, ws)
        report = course_reports.update_course_reports(spark, lines, logs, ledger, ws)
    merged = loading.merge_export_corrections(first, export_lines(spark, FILES))
    assert_same_rows(spark_rows(spark.table(logs).select(*LOG_COLUMN_NAMES)), spark_rows(merged))
    afresh = course_reports.course_report(course_reports.student_week_sums(merged))
    assert_same_rows(spark_rows(report), spark_rows(afresh))
    assert (1, 5, 21, 5, 8) in spark_rows(report)


def test_later_merges_read_only_replaced_weeks(spark, monkeypatch):
    ws = Workspace(spark)
    logs, ledger = ws.table("user_logs"), ws.table("merged")
    replace_table(spark.createDataFrame([log_row(1, u, w, 1) for u in range(4) for w in range(1, 9)], user_logs_schema()),
                  logs, ws.new_location("user_logs"))
    course_reports.update_course_reports(spark, export_lines(spark, {"one": FILES["one"]}), logs, ledger, ws)
    summed, sums = [], course_reports.student_week_sums
    monkeypatch.setattr(course_reports, "student_week_sums", lambda rows: summed.append(rows) or sums(rows))
    course_reports.update_course_reports(spark, export_lines(spark, {"two": FILES["two"]}), logs, ledger, ws)
    assert {r[0] for r in summed[0].select("num_week").distinct().collect()} == {5, 7, None}
    plan = summed[0]._jdf.queryExecution().executedPlan().toString()
    assert "week_part" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_managed_merge_in_any_order(spark):
    """An older file that is merged later does not win over a newer one."""
    for order in (["one", "three"], ["three", "one"]):
        ws = Workspace(spark)
        spark.createDataFrame([log_row(1, 1, 5, 3)], user_logs_schema()).write.saveAsTable(ws.table("user_logs"))
        for name in order:
            merged = pipelines.merge_exports_into(
                spark, export_lines(spark, {name: FILES[name]}), ws.table("user_logs"), ws.table("merged"), ws)
        assert [r.s_all for r in merged.where("courseid = 1 AND userid = 1").collect()] == [7]


def test_a_merge_leaves_rows_without_a_new_version_where_they_are(spark):
    """Only rows that an export may replace are shuffled, whatever the size of the tables."""
    def rows(ids, file_name):
        values = {"userid": F.col("id"), "courseid": F.lit(1), "num_week": F.lit(20), "file_name": F.lit(file_name),
                  "line_no": F.col("id"), "exported_at": F.lit(DAYS[0])}
        kinds = {f.name: f.dataType for f in user_logs_schema()} | pipelines.ORIGIN
        return ids.select(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        merged = pipelines._merge_into_weeks(rows(spark.range(0, 300, 1, 3), None), rows(spark.range(5, 6), "new"))
        found = merged.select("userid", "file_name", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted(r.userid for r in found) == list(range(300))
    assert [r.userid for r in found if r.file_name] == [5]
    assert all(r.part == r.userid // 100 for r in found if not r.file_name)


def test_sums_of_a_week_lie_in_few_parts(spark):
    """Each part of the sums becomes one file for every week in it."""
    logs = spark.range(8000).selectExpr(
        "CAST(id % 3 AS INT) AS courseid", "CAST(id DIV 8 AS INT) AS userid", "CAST(id % 8 AS INT) AS num_week",
        "1 AS s_all")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sums = course_reports.student_week_sums(logs)
        assert sums.count() == 8000
        assert sums.select("num_week", F.spark_partition_id()).distinct().count() < 20
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
