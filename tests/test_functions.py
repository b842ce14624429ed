"""Column functions and operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from coursestats.functions.dates import parse_assessment_date
from coursestats.functions.numbers import mean_to_two_places
from coursestats.functions.text import decode_funding, sorted_distinct_join
from coursestats.operators.aggregates import argmax_per_group, top_k_per_group
from coursestats.operators.joins import with_department


def test_exact_half_even_mean(spark):
    rng = random.Random(5)
    pairs = [(s, n) for n in (1, 2, 3, 4, 8, 40, 200, 7, 9999) for s in range(0, 41)]
    pairs += [(rng.randrange(0, 10 ** 9), rng.randrange(1, 10 ** 5)) for _ in range(2000)]
    pairs += [(None, 0), (5, 0)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = df.select("s", "n", mean_to_two_places("s", "n").alias("m")).collect()
    for r in got:
        if not r.n:
            assert r.m is None
            continue
        want = (Decimal(r.s) / Decimal(r.n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert r.m == float(want), (r.s, r.n, r.m, want)


def test_sorted_distinct_join(spark):
    df = spark.createDataFrame(
        [(1, "АиМ"), (1, "CS"), (1, "АСК"), (1, "CS"), (2, None), (3, "x")], "k int, v string")
    got = {r.k: r.j for r in df.groupBy("k").agg(sorted_distinct_join("v").alias("j")).collect()}
    assert got == {1: "CS, АСК, АиМ", 2: None, 3: "x"}


def test_decode_funding(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "c string")
    assert [r[0] for r in df.select(decode_funding("c")).collect()] == [
        "бюджет", "контракт", "3", None]


def test_assessment_dates(spark):
    texts = ["01.06.2026", "2026-06-01", "31.02.2026", "2026-02-30", "1.06.2026",
             "01.06.2026 ", "2026/06/01", "٠١.٠٦.٢٠٢٦", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_assessment_date("t")).collect()]
    assert got == [dt.date(2026, 6, 1), dt.date(2026, 6, 1)] + [None] * 7


def test_argmax_breaks_ties_by_smallest_pick(spark):
    df = spark.createDataFrame(
        [(1, 6, 10), (1, 7, 10), (1, 8, 3), (2, 5, None), (3, 9, 1)], "g int, w int, e long")
    got = {r.g: (r.w, r.e) for r in argmax_per_group(df, ["g"], "e", "w").collect()}
    assert got == {1: (6, 10), 3: (9, 1)}


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("a", 4, None), ("b", 1, 1)],
        "g string, u int, t long")
    ranked = top_k_per_group(df, ["g"], [F.desc_nulls_last("t"), F.asc("u")], 3)
    got = sorted((r.g, r.rank, r.u) for r in ranked.collect())
    assert got == [("a", 1, 3), ("a", 2, 1), ("a", 3, 2), ("b", 1, 1)]


def test_dimension_join_without_broadcast_above_the_bound(spark):
    logs = spark.createDataFrame([("07", 1), ("7", 2), ("x", 3), (None, 4)],
                                 "depart string, userid int")
    depts = spark.createDataFrame([(7, "A"), (8, "B")], "id long, department_name string")
    small = with_department(logs, depts, how="left", max_rows=1)
    hinted = with_department(logs, depts, how="left")
    assert "broadcast" not in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    got = sorted((r.userid, r.department_name) for r in small.collect())
    assert got == [(1, "A"), (2, "A"), (3, None), (4, None)]
