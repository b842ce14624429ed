"""The mean-column check against a plain Python count, and the report runner's round trip."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from conftest import sf_dir
from compare import assert_same_rows, spark_rows
from coursestats.plans import activity, pipelines
from coursestats.schema import AVG_COLUMNS, COUNTER_COLUMNS
from coursestats.workspace import Workspace


def test_avg_column_consistency_matches_python(spark):
    logs = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "user_logs.parquet"))
    cols = ["userid", "courseid", "num_week", *COUNTER_COLUMNS, *AVG_COLUMNS]
    rows = {tuple(r) for r in logs.select(*cols).collect()
            if r.userid is not None and r.courseid is not None and r.num_week is not None}
    by_pair = defaultdict(list)
    for r in rows:
        by_pair[(r[0], r[1])].append(r)
    want = {c: [0, 0, 0, 0, 0] for c in AVG_COLUMNS}
    for pair_rows in by_pair.values():
        first = min(r[2] for r in pair_rows)
        for r in pair_rows:
            for i, (counter, avg) in enumerate(zip(COUNTER_COLUMNS, AVG_COLUMNS)):
                text = r[3 + len(COUNTER_COLUMNS) + i]
                counts = want[avg]
                if text is None:
                    counts[3] += 1
                    continue
                try:
                    value = float(text.strip().replace(",", "."))
                except ValueError:
                    counts[4] += 1
                    continue
                counts[0] += 1
                upto = [x[3 + i] for x in pair_rows if x[2] <= r[2] and x[3 + i] is not None]
                if not upto:
                    continue
                expected = sum(upto) / (r[2] - first + 1)
                counts[1 if abs(value - expected) <= 0.005 + 1e-9 else 2] += 1
    got = {r.column_name: [r.n_checked, r.n_agree, r.n_disagree, r.n_null, r.n_unparsable]
           for r in activity.avg_column_consistency(logs).collect()}
    assert got == want


def test_report_runner_writes_each_report(spark):
    d = sf_dir("sf0.001")
    logs = spark.read.parquet(os.path.join(d, "user_logs.parquet"))
    depts = spark.read.parquet(os.path.join(d, "departments.parquet"))
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-runner-"))
    summary = {r.report: (r.n_rows, r.table)
               for r in pipelines.portal_report_notebook(spark, logs, depts, ws).collect()}
    assert list(summary) == [name for name, _, _ in pipelines.NOTEBOOK_REPORTS]
    tables = {"logs": logs, "departments": depts}
    for name, report, needs in pipelines.NOTEBOOK_REPORTS:
        n_rows, table = summary[name]
        stored = spark_rows(spark.table(table))
        assert len(stored) == n_rows
        if name == "avg_columns_preview":
            continue
        assert_same_rows(stored, spark_rows(report(*[tables[t] for t in needs])))


def test_activity_profiles_match_python(spark):
    from coursestats.plans import models

    logs = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "user_logs.parquet"))
    weekly = defaultdict(lambda: defaultdict(int))
    for r in logs.select("userid", "num_week", "s_all").collect():
        if r.userid is None or r.num_week is None:
            continue
        weekly[r.userid][r.num_week] += r.s_all or 0
    got = {r.userid: r for r in models.student_activity_profiles(logs).collect()}
    assert set(got) == set(weekly)
    for user, weeks in weekly.items():
        p = got[user]
        assert p.total_events == sum(weeks.values())
        assert p.active_weeks == len(weeks)
        assert p.week_span == max(weeks) - min(weeks)
        assert abs(p.mean_weekly_events - sum(weeks.values()) / len(weeks)) < 1e-9
