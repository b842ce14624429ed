"""Connected components against hand-made graphs, and the folder that intermediate tables need."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest

from coursestats.operators.components import connected_components
from coursestats.workspace import checkpoint_root


def components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}


def test_long_chain_is_one_component(spark):
    assert components(spark, [(i, i + 1) for i in range(300)]) == {i: 0 for i in range(301)}


def test_random_links_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(None, 5), (7, None)]
    parent = list(range(200))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    nodes = set()
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        nodes |= {a, b}
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    assert components(spark, links) == {n: find(n) for n in nodes}


def test_no_links(spark):
    assert components(spark, []) == {}


def test_a_cluster_needs_a_shared_folder():
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="yarn"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
