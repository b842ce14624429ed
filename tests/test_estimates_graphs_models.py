"""Estimates within their error bounds, graphs against brute force, models against baselines."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import sf_dir
from coursestats.operators.joins import with_department
from coursestats.plans import approximate, graphs, models


@pytest.fixture(scope="module")
def tables(spark):
    d = sf_dir("sf0.01")
    return (spark.read.parquet(os.path.join(d, "user_logs.parquet")),
            spark.read.parquet(os.path.join(d, "departments.parquet")))


def test_distinct_students_within_five_percent(tables):
    logs, depts = tables
    est = {r.department_name: r.students
           for r in approximate.approx_distinct_students_per_department(logs, depts).collect()}
    exact = {r.department_name: r.n for r in with_department(logs, depts).groupBy(
        "department_name").agg(F.count_distinct("userid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.05 * n, name


def test_quantiles_within_rank_error(tables):
    logs, _ = tables
    got = approximate.approx_activity_quantiles_per_week(logs).collect()
    values = defaultdict(list)
    for r in logs.where("num_week IS NOT NULL AND s_all IS NOT NULL").select(
            "num_week", "s_all").collect():
        values[r.num_week].append(r.s_all)
    assert {r.num_week for r in got} == set(values)
    for r in got:
        vals = values[r.num_week]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert below < (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_heavy_hitters(tables):
    logs, _ = tables
    got = {r.courseid: r.est_rows for r in approximate.approx_course_heavy_hitters(logs).collect()}
    counts = {r.courseid: r["count"] for r in
              logs.where("courseid IS NOT NULL").groupBy("courseid").count().collect()}
    total = sum(counts.values())
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * total


def _membership(logs, depts):
    joined = with_department(logs.where("courseid IS NOT NULL"), depts, name_only=False)
    return {(r.dept_id, r.courseid) for r in joined.select("dept_id", "courseid").collect()}


def test_components_match_union_find(tables):
    logs, depts = tables
    members = _membership(logs, depts)
    ids = [r.id for r in depts.collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_course = defaultdict(list)
    for d, c in members:
        by_course[c].append(d)
    for ds in by_course.values():
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.component, r.component_size)
           for r in graphs.department_components(logs, depts).collect()}
    assert got == want


def test_department_pairs_match_brute_force(tables):
    logs, depts = tables
    members = _membership(logs, depts)
    by_dept = defaultdict(set)
    for d, c in members:
        by_dept[d].add(c)
    want = {}
    for a in by_dept:
        for b in by_dept:
            if a < b and by_dept[a] & by_dept[b]:
                want[(a, b)] = len(by_dept[a] & by_dept[b])
    got = {(r.dept_a, r.dept_b): r.shared_courses
           for r in graphs.shared_course_department_pairs(logs, depts).collect()}
    assert got == want


def test_grade_prediction_beats_majority(tables):
    logs, _ = tables
    feats = models.pair_features(logs)
    pred = models.grade_prediction(logs).join(
        feats.select("userid", "courseid", "grade"), ["userid", "courseid"])
    assert pred.count() == feats.count()
    held = pred.where(models.is_holdout("userid") & F.col("grade").isNotNull())
    acc = held.agg(F.avg((F.col("grade") == F.col("predicted_grade")).cast("double"))).first()[0]
    train = feats.where(F.col("grade").isNotNull() & ~models.is_holdout("userid"))
    major = train.groupBy("grade").count().orderBy(F.desc("count"), "grade").first()["grade"]
    base = held.agg(F.avg((F.col("grade") == F.lit(major)).cast("double"))).first()[0]
    assert acc >= base + 0.05


def test_risk_auc_on_held_out_pairs(tables):
    logs, _ = tables
    feats = models.pair_features(logs)
    risk = models.at_risk_prediction(logs)
    assert risk.where("risk < 0 OR risk > 1").count() == 0
    labelled = risk.join(feats, ["userid", "courseid"]).withColumn(
        "label", F.when(F.col("any_fail"), 1.0).when(F.col("any_valid"), 0.0)
    ).where(F.col("label").isNotNull() & models.is_holdout("userid"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        labelled)
    assert auc >= 0.7


def test_clusters_cover_every_student(tables):
    logs, _ = tables
    clusters = models.student_activity_clusters(logs)
    students = logs.where("userid IS NOT NULL AND num_week IS NOT NULL").select(
        "userid").distinct().count()
    assert clusters.count() == students
    assert clusters.select("cluster").distinct().count() > 1
