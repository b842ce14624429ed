"""Load pipelines: strict parsing, whole-file rejection, newest versions, restarts and reloads.

All lines and files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coursestats.functions.numbers import decimal_comma_number, strict_int
from coursestats.operators.tables import ConstraintViolation, enforce, replace_table, violations
from coursestats.plans import loading, pipelines
from coursestats.schema import LOG_COLUMN_NAMES
from coursestats.sources.csv_files import read_departments_csv, read_user_logs_csv
from coursestats.workspace import Workspace

HEADER = ",".join(c.upper() for c in LOG_COLUMN_NAMES)


def log_line(course, user, week, s_all, extra="x"):
    values = [str(course), str(user), str(week), str(s_all), '"2,5"', "1", "1", "0", "0", "0",
              "0", "0", "0", "5", extra, "7", "1", "очная", "бакалавриат", "4", "2", ""]
    return ",".join(v if v != "" else "" for v in values)


def lines_df(spark, files):
    """files: list of (file_name, exported_at, [data lines]); a header is added to each."""
    rows = []
    for name, when, data in files:
        rows.append((name, 1, when, HEADER))
        rows += [(name, i + 2, when, text) for i, text in enumerate(data)]
    return spark.createDataFrame(
        rows, "file_name string, line_no long, exported_at timestamp_ntz, line string")


T1 = dt.datetime(2026, 5, 11, 8, 0)
T2 = dt.datetime(2026, 5, 18, 8, 0)
T3 = dt.datetime(2026, 5, 25, 8, 0)


@pytest.fixture()
def ws(spark):
    return Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-ws-"))


def test_file_with_a_bad_line_is_rejected_whole(spark):
    lines = lines_df(spark, [
        ("a.csv", T1, [log_line(1, 10, 19, 5), log_line(1, 11, 19, 6)]),
        ("b.csv", T1, [log_line(2, 10, 19, 5), "x,1,19"]),
        ("c.csv", T2, []),
    ])
    loaded = loading.load_log_exports(lines).collect()
    assert sorted((r.file_name, r.line_no) for r in loaded) == [("a.csv", 2), ("a.csv", 3)]
    audit = {r.file_name: r for r in loading.export_file_audit(lines).collect()}
    assert (audit["b.csv"].data_lines, audit["b.csv"].bad_lines, audit["b.csv"].accepted) == (
        2, 1, False)
    assert (audit["c.csv"].data_lines, audit["c.csv"].accepted, audit["c.csv"].min_week) == (
        0, True, None)
    assert (audit["a.csv"].min_week, audit["a.csv"].max_week) == (19, 19)
    bad = loading.quarantine_export_lines(lines).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in bad] == [("b.csv", 3, "field_count")]


def test_newest_version_wins_by_time_then_line(spark):
    lines = lines_df(spark, [
        ("late.csv", T2, [log_line(1, 10, 19, 50), log_line(1, 10, 19, 51)]),
        ("early.csv", T1, [log_line(1, 10, 19, 5), log_line(1, 11, 19, 6),
                           log_line("", 12, 19, 7)]),
    ])
    latest = {(r.courseid, r.userid, r.num_week): (r.s_all, r.file_name)
              for r in loading.latest_export_rows(lines).collect()}
    assert latest == {(1, 10, 19): (51, "late.csv"), (1, 11, 19): (6, "early.csv")}


def test_merge_replaces_keys_and_keeps_the_rest(spark):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 50), log_line("", 12, 19, 7)])])
    parsed = loading.load_log_exports(lines).select(*LOG_COLUMN_NAMES)
    base = parsed.where(F.lit(False))
    old = [r.asDict() for r in parsed.collect() if r.courseid == 1][0]
    twice = spark.createDataFrame([dict(old, s_all=1), dict(old, s_all=2),
                                   dict(old, userid=99, s_all=3)], base.schema)
    merged = loading.merge_export_corrections(twice, lines).collect()
    got = sorted(((r.courseid, r.userid, r.s_all) for r in merged), key=str)
    assert got == sorted([(1, 10, 50), (1, 99, 3), (None, 12, 7)], key=str)


def test_late_rows_count_days_from_the_due_monday(spark):
    lines = lines_df(spark, [
        ("w19.csv", dt.datetime(2026, 5, 11, 8, 0), [log_line(1, 10, 19, 5)]),
        ("w19-late.csv", dt.datetime(2026, 5, 18, 0, 0), [log_line(1, 11, 19, 5)]),
        ("w19-later.csv", dt.datetime(2026, 5, 26, 23, 0), [log_line(1, 12, 19, 5)]),
    ])
    late = sorted((r.file_name, r.days_late) for r in loading.late_export_rows(lines).collect())
    assert late == [("w19-late.csv", 7), ("w19-later.csv", 15)]


def test_incremental_load_restarts_without_loss_or_repeats(spark, ws, monkeypatch):
    files = [(f"f{i}.csv", dt.datetime(2026, 5, 11 + i, 8, 0),
              [log_line(1, 100 + i, 19, i), log_line(2, 100 + i, 19, i)]) for i in range(5)]
    files.append(("bad.csv", dt.datetime(2026, 5, 13, 9, 0), ["1,2"]))
    lines = lines_df(spark, files)
    target, ledger = ws.table("loaded"), ws.table("ledger")
    write_rows, calls = loading.accepted_export_rows, []

    def stop_at_second_batch(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("disk gone")
        return write_rows(*args)

    monkeypatch.setattr(loading, "accepted_export_rows", stop_at_second_batch)
    with pytest.raises(OSError):
        pipelines.incremental_export_load(spark, lines, target, ledger, ws, files_per_batch=2)
    monkeypatch.undo()
    assert pipelines.committed_rows(spark, target, ledger).count() == 4
    done = pipelines.incremental_export_load(spark, lines, target, ledger, ws, files_per_batch=2)
    again = pipelines.incremental_export_load(spark, lines, target, ledger, ws, files_per_batch=2)
    want = sorted((r.file_name, r.line_no) for r in loading.load_log_exports(lines).collect())
    assert sorted((r.file_name, r.line_no) for r in done.collect()) == want
    assert sorted((r.file_name, r.line_no) for r in again.collect()) == want
    statuses = {r.file_name: r.status for r in spark.table(ledger).collect()}
    assert statuses["bad.csv"] == "rejected" and len(statuses) == 6


def test_rows_of_an_unrecorded_batch_stay_hidden(spark, ws):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 5)])])
    target, ledger = ws.table("loaded"), ws.table("ledger")
    pipelines.incremental_export_load(spark, lines, target, ledger, ws)
    # A batch whose rows were written but never recorded, as after a crash.
    stray = spark.table(target).withColumn("batch_id", F.lit("unrecorded"))
    stray.write.insertInto(target)
    assert pipelines.committed_rows(spark, target, ledger).count() == 1


def test_merge_into_table_is_idempotent(spark, ws):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 50), log_line("", 12, 19, 7)])])
    table = ws.table("user_logs")
    start = loading.load_log_exports(lines_df(spark, [("s.csv", T1, [log_line(1, 10, 19, 1),
                                                                    log_line(3, 3, 19, 3)])]))
    replace_table(start.select(*LOG_COLUMN_NAMES), table, ws.new_location("user_logs"))
    once = sorted((tuple(r) for r in pipelines.merge_exports_into(
        spark, lines, table, ws.table("ledger"), ws).collect()), key=str)
    twice = sorted((tuple(r) for r in pipelines.merge_exports_into(
        spark, lines, table, ws.table("ledger"), ws).collect()), key=str)
    assert once == twice
    assert sorted(((r[0], r[1], r[3]) for r in once), key=str) == sorted(
        [(1, 10, 50), (3, 3, 3), (None, 12, 7)], key=str)


def dept_lines(spark, text_lines, name="departments.csv"):
    rows = [(name, i + 1, t) for i, t in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_reload_departments_validates_before_replacing(spark, ws):
    table = ws.table("departments")
    good = dept_lines(spark, ["id,name", "1,АиМ", '2,"ЛиК, филиал"', "3,CS", ""])
    first = sorted(tuple(r) for r in pipelines.reload_departments(spark, good, table, ws).collect())
    assert first == [(1, "АиМ"), (2, "ЛиК, филиал"), (3, "CS")]
    again = sorted(tuple(r) for r in pipelines.reload_departments(spark, good, table, ws).collect())
    assert again == first
    for bad in (["id,name", "1,A", "1,B"], ["id,name", "x,A"], ["id,name", "1,"],
                ["id,name", "1,A,extra"], ["id,name", "4," + "я" * 256]):
        with pytest.raises(ConstraintViolation):
            pipelines.reload_departments(spark, dept_lines(spark, bad), table, ws)
        assert sorted(tuple(r) for r in spark.table(table).collect()) == first


def test_initial_load_reports_counts(spark, ws):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 5), log_line(1, 11, 19, 6)]),
                             ("b.csv", T1, ["broken"])])
    depts = dept_lines(spark, ["id,name", "7,АиМ", "8,CS"])
    got = dict(tuple(r) for r in pipelines.initial_portal_load(spark, lines, depts, ws).collect())
    assert got == {"Departments loaded:": 2, "User logs updated:": 2}
    assert spark.table(ws.table("enriched_user_logs")).where(
        "department_name = 'АиМ'").count() == 2


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_strict_casts_fail_on_bad_text(spark, ansi):
    ok = spark.createDataFrame([(" 7",), ("+7",), ("07",), (None,)], "v string")
    assert [r[0] for r in ok.select(strict_int("v")).collect()] == [7, 7, 7, None]
    for bad in ("x", "7.0", "", "2147483648"):
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception):
            df.select(strict_int("v")).collect()
    nums = spark.createDataFrame([("2,5",), (" 12.5 ",), ("12",), ("1e3",), (None,)], "v string")
    assert [r[0] for r in nums.select(decimal_comma_number("v")).collect()] == [
        2.5, 12.5, 12.0, 1000.0, None]
    for bad in ("1,2,3", "abc", "1d", "NaN", "Infinity"):
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception):
            df.select(decimal_comma_number("v")).collect()


def test_normalize_is_idempotent(spark):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 5)])])
    logs = loading.load_log_exports(lines).select(*LOG_COLUMN_NAMES)
    once = loading.normalize_avg_columns(logs)
    twice = loading.normalize_avg_columns(once)
    assert once.collect() == twice.collect()
    assert once.first().s_all_avg == 2.5


def test_csv_file_load_cases(spark):
    folder = tempfile.mkdtemp(prefix="coursestats-csv-")
    path = os.path.join(folder, "logs.csv")
    rows = [
        HEADER,
        '1, 7,+7,07,"2,5",1,1,0,0,0,0,0,0,5,"x ""y"", z",7,1,,"",4,2,',
        "",
    ]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(rows) + "\n")
    got = read_user_logs_csv(spark, path).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.userid, r.num_week, r.s_all) == (7, 7, 7)
    assert r.name_vatt == 'x "y", z' and r.name_formopril is None and r.leveled == ""
    assert decimal_comma_number("s_all_avg") is not None
    assert read_user_logs_csv(spark, path).select(decimal_comma_number("s_all_avg")).first()[0] == 2.5
    bad_path = os.path.join(folder, "bad.csv")
    with open(bad_path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "x" + ",1" * 21 + "\n")
    with pytest.raises(Exception):
        read_user_logs_csv(spark, bad_path).collect()
    dept_path = os.path.join(folder, "departments.csv")
    with open(dept_path, "w", encoding="utf-8") as f:
        f.write('id,name\n1,АиМ\n2,"ЛиК, филиал"\n')
    assert sorted(tuple(r) for r in read_departments_csv(spark, dept_path).collect()) == [
        (1, "АиМ"), (2, "ЛиК, филиал")]


def test_constraint_violations_stop_the_load(spark):
    depts = spark.createDataFrame([(1, "A"), (1, "B"), (None, "C"), (2, None)],
                                  "id long, department_name string")
    report = {(r.rule, r.column_name): r.n_rows
              for r in violations(depts, "departments", key="id", not_null=["department_name"],
                                  max_length=["department_name"]).collect()}
    assert report == {("null_key", "id"): 1, ("duplicate_key", "id"): 2,
                      ("null_value", "department_name"): 1, ("too_long", "department_name"): 0}
    with pytest.raises(ConstraintViolation):
        enforce(violations(depts, "departments", key="id"))


def test_append_keeps_existing_rows_and_files(spark, ws):
    table = ws.table("user_logs")
    first = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 5)])])
    pipelines.append_user_logs(spark, first, table, ws)
    files_before = set(spark.table(table).inputFiles())
    second = lines_df(spark, [("b.csv", T2, [log_line(1, 10, 19, 5), log_line(2, 11, 20, 6)]),
                              ("c.csv", T2, ["bad"])])
    after = pipelines.append_user_logs(spark, second, table, ws)
    assert after.count() == 3
    assert files_before <= set(after.inputFiles())


def test_later_merges_rewrite_only_touched_weeks(spark, ws):
    table, ledger = ws.table("user_logs"), ws.table("ledger")
    start = loading.load_log_exports(lines_df(spark, [("s.csv", T1, [
        log_line(1, 10, 19, 1), log_line(3, 3, 17, 3), log_line(4, 4, "", 4)])]))
    replace_table(start.select(*LOG_COLUMN_NAMES), table, ws.new_location("user_logs"))
    first = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 50)])])
    pipelines.merge_exports_into(spark, first, table, ledger, ws)
    assert pipelines.is_week_partitioned(spark, table)
    week17 = set(spark.table(table).where("week_part = 17").inputFiles())
    second = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 19, 50)]),
                              ("b.csv", T2, [log_line(1, 10, 19, 60), log_line(2, 20, 20, 7),
                                             log_line("", 12, 20, 5)])])
    got = pipelines.merge_exports_into(spark, second, table, ledger, ws)
    rows = sorted(((r.courseid, r.userid, r.num_week, r.s_all) for r in got.collect()), key=str)
    assert rows == sorted([(1, 10, 19, 60), (3, 3, 17, 3), (4, 4, None, 4), (2, 20, 20, 7),
                           (None, 12, 20, 5)], key=str)
    assert set(spark.table(table).where("week_part = 17").inputFiles()) == week17
    again = pipelines.merge_exports_into(spark, second, table, ledger, ws)
    assert sorted((tuple(r) for r in again.collect()), key=str) == sorted(
        (tuple(r) for r in got.collect()), key=str)


def start_table(spark, ws):
    table = ws.table("user_logs")
    start = loading.load_log_exports(lines_df(spark, [("s.csv", T1, [log_line(1, 10, 19, 1)])]))
    replace_table(start.select(*LOG_COLUMN_NAMES), table, ws.new_location("user_logs"))
    return table


def test_an_older_export_merged_later_keeps_newer_values(spark, ws):
    table, ledger = start_table(spark, ws), ws.table("ledger")
    newer = lines_df(spark, [("b.csv", dt.datetime(2026, 5, 20), [log_line(1, 10, 19, 200)])])
    older = lines_df(spark, [("a.csv", dt.datetime(2026, 5, 10), [log_line(1, 10, 19, 100)])])
    pipelines.merge_exports_into(spark, newer, table, ledger, ws)
    got = pipelines.merge_exports_into(spark, older, table, ledger, ws)
    assert [r.s_all for r in got.collect()] == [200]


def test_a_merge_repeated_after_a_lost_ledger_changes_nothing(spark, ws):
    table = start_table(spark, ws)
    lines = lines_df(spark, [("a.csv", T2, [log_line(1, 10, 19, 5), log_line("", 12, 19, 7)])])
    once = pipelines.merge_exports_into(spark, lines, table, ws.table("ledger"), ws).collect()
    again = pipelines.merge_exports_into(spark, lines, table, ws.table("other_ledger"), ws).collect()
    assert len(once) == 2 and sorted(map(str, once)) == sorted(map(str, again))


def test_very_long_fields_are_reported_and_do_not_end_the_session(spark):
    long_text = "x" * 1_000_000
    plain, quoted = log_line(1, 10, 19, 5), log_line(1, 11, 19, 5)
    lines = lines_df(spark, [("a.csv", T1, [plain.rsplit(",", 1)[0] + "," + long_text,
                                            quoted.rsplit(",", 1)[0] + ',"' + long_text + '"'])])
    assert [r.reason for r in loading.quarantine_export_lines(lines).collect()] == ["too_long"] * 2


def test_every_rejected_file_is_reported(spark):
    lines = lines_df(spark, [(f"bad{i}.csv", T1, ["1,2"]) for i in range(150)])
    assert loading.report_rejected_files(loading.export_file_status(lines)) == 150


def test_a_huge_week_number_is_not_late(spark):
    lines = lines_df(spark, [("a.csv", T1, [log_line(1, 10, 400_000_000, 5)])])
    assert loading.late_export_rows(lines).collect() == []


def test_first_load_from_csv_files(spark, tmp_path):
    def csv_file(name, *lines):
        path = tmp_path / name
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(path)

    good = csv_file("good.csv", HEADER, log_line(1, 10, 19, 1), log_line(1, 11, 19, 2))
    departments = csv_file("departments.csv", "id,name", "7,Physics", '8,"Law, Economics"')
    ws = Workspace(spark)
    counts = pipelines.load_portal_files(spark, good, departments, ws).collect()
    assert [r[1] for r in counts] == [2, 2]
    short = csv_file("short.csv", HEADER, log_line(1, 12, 19, 1), "1,2,3")
    text = csv_file("text.csv", HEADER, log_line(1, "ten", 19, 1))
    wrong_departments = csv_file("wrong.csv", "id,name", "7,Physics,extra")
    for logs, depts in ((short, departments), (text, departments), (good, wrong_departments)):
        with pytest.raises(Exception):
            pipelines.load_portal_files(spark, logs, depts, ws)
        view = spark.table(ws.table("enriched_user_logs")).collect()
        assert sorted(tuple(r) for r in view) == [(10, 1, "Physics"), (11, 1, "Physics")]
