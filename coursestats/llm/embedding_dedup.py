"""Near copies among embedding vectors, by Euclidean p-stable hashing.

A normalised vector is projected on random Gaussian directions; each projection is
shifted and cut into steps of a fixed width.  The steps of several projections
together name a bucket, and several tables of buckets are kept.  Two vectors at
cosine 0.98 lie 0.2 apart and share one projection's step with probability 0.84, so
with 8 projections and 32 tables they share a bucket with probability 0.9998.
Vectors that share a bucket are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.llm.regions import block_pairs, shared_regions, smallest_linked
from coursestats.operators.components import connected_components
from coursestats.workspace import stored

TABLES = 32
PROJECTIONS = 8
STEP = 1.0
BLOCK_ROWS = 512
TASK_ROWS = 4096
# Regions of at most this many rows are compared together, pair by pair.
SMALL_REGION = 32
# Numbers on one side of the pairs that are multiplied at once.
PAIR_NUMBERS = 4_000_000


def _hash_vectors(tables: int, projections: int, step: float, seed: int):
    """A task function adding each vector's bucket in every table."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["embedding"].map(len)):
                random = np.random.default_rng([seed, size])
                directions = random.standard_normal((size, tables * projections))
                shifts = random.uniform(0, step, tables * projections)
                mix = random.integers(1, 2**62, projections, dtype="int64") | 1
                unit = np.stack(group["embedding"].to_numpy()).astype("float64")
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                steps = np.floor((unit @ directions + shifts) / step).astype("int64")
                buckets = (steps.reshape(len(unit), tables, projections) * mix).sum(axis=2)
                yield pd.DataFrame({"first_id": group["first_id"], "ids": group["ids"],
                                    "label": group["label"], "unit": list(unit),
                                    "buckets": list(buckets)})

    return hashed


def _compare_matrix(unit: np.ndarray, buckets: np.ndarray, part: pd.DataFrame, min_cosine: float):
    """Links not yet seen in an earlier table and the cluster of each row of one large region."""
    block = part["block"].to_numpy()
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if part["block_a"].iloc[0] != part["block_b"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    fresh = linked.copy()
    for table in range(part["table"].iloc[0]):
        fresh &= buckets[:, table][:, None] != buckets[:, table][None, :]
    return fresh @ part["ids"].to_numpy(), smallest_linked(linked)


def _compare_pairs(unit: np.ndarray, buckets: np.ndarray, rows: pd.DataFrame, ends: np.ndarray, min_cosine: float):
    """The same for many small regions together; ``ends`` is where each row's region ends."""
    partners = ends - np.arange(len(rows)) - 1
    left = np.repeat(np.arange(len(rows)), partners)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    block, two_blocks = rows["block"].to_numpy(), (rows["block_a"] != rows["block_b"]).to_numpy()
    wanted = ~two_blocks[left] | (block[left] != block[right])
    left, right = left[wanted], right[wanted]
    slice_pairs = max(1, PAIR_NUMBERS // unit.shape[1])
    linked = np.concatenate([np.zeros(0, bool)] + [
        np.einsum("ij,ij->i", unit[left[at:at + slice_pairs]], unit[right[at:at + slice_pairs]]) >= min_cosine
        for at in range(0, len(left), slice_pairs)])
    left, right = left[linked], right[linked]
    earlier = np.arange(buckets.shape[1]) < rows["table"].to_numpy()[left][:, None]
    fresh = ~((buckets[left] == buckets[right]) & earlier).any(axis=1)
    ids, links = rows["ids"].to_numpy(), np.zeros(len(rows), "int64")
    np.add.at(links, left[fresh], ids[right[fresh]])
    np.add.at(links, right[fresh], ids[left[fresh]])
    reach = np.arange(len(rows))
    while True:
        nearer = reach.copy()
        np.minimum.at(nearer, left, reach[right])
        np.minimum.at(nearer, right, reach[left])
        nearer = nearer[nearer]
        if (nearer == reach).all():
            return links, reach
        reach = nearer


def _compare(min_cosine: float):
    """A group function counting new links and naming clusters in many regions of rows.

    Rows that link with nothing in their region are left out.
    """
    part_key = ["table", "bucket", "label", "block_a", "block_b"]

    def compare_size(rows: pd.DataFrame) -> pd.DataFrame:
        number = rows.groupby(part_key, sort=False).ngroup()
        rows = rows.assign(part=number).sort_values(["part", "first_id"], ignore_index=True)
        unit, buckets = np.stack(rows["unit"].to_numpy()), np.stack(rows["buckets"].to_numpy())
        sizes = np.bincount(rows["part"])
        ends = np.cumsum(sizes)
        links, cluster = np.zeros(len(rows), "int64"), np.arange(len(rows))
        small = np.flatnonzero(sizes[rows["part"]] <= SMALL_REGION)
        if len(small):
            small_ends = np.cumsum(sizes * (sizes <= SMALL_REGION))[rows["part"].to_numpy()[small]]
            found, nearest = _compare_pairs(
                unit[small], buckets[small], rows.iloc[small], small_ends, min_cosine)
            links[small], cluster[small] = found, small[nearest]
        for part in np.flatnonzero(sizes > SMALL_REGION):
            at = slice(ends[part] - sizes[part], ends[part])
            found, nearest = _compare_matrix(unit[at], buckets[at], rows.iloc[at], min_cosine)
            links[at], cluster[at] = found, at.start + nearest
        ids = rows["first_id"].to_numpy()
        out = pd.DataFrame({"first_id": ids, "links": links, "cluster": ids[cluster]})
        return out[(links > 0) | (out["cluster"] != out["first_id"])]

    def compare_regions(regions: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare_size(rows) for _, rows in regions.groupby("size")])

    return compare_regions


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    step: float = STEP,
    block_rows: int = BLOCK_ROWS,
    seed: int = 17,
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors are compared within a label.  Equal vectors are hashed and compared once
    and counted for each id that has them.  A vector that is NULL, empty or zero or has
    a NULL or non-finite component, and one without a label or an id, links with
    nothing: 0 links, its own id as component, kept.  Rows that repeat an id are one
    vector of the graph.  An empty table gives an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    distinct = stored(
        rows.where(usable).distinct().groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("ids")))
    hashed = stored(distinct.mapInPandas(
        _hash_vectors(tables, projections, step, seed),
        f"first_id long, ids long, label {rows.schema['label'].dataType.simpleString()}, "
        "unit array<double>, buckets array<long>"))
    region = ["table", "bucket", "label", "size"]
    places = hashed.select("first_id", "label", F.size("unit").alias("size"),
                           F.posexplode("buckets").alias("table", "bucket"))
    meetings = stored(block_pairs(shared_regions(places, region), F.col("first_id"), block_rows))
    # Most regions hold a few vectors, so about TASK_ROWS rows of regions go to Python at once.
    groups = meetings.count() // TASK_ROWS + 1
    found = stored(
        meetings.join(hashed.select("first_id", "label", "ids", "unit", "buckets"), ["first_id", "label"])
        .groupBy(F.pmod(F.xxhash64(*region, "block_a", "block_b"), F.lit(groups)))
        .applyInPandas(_compare(min_cosine), "first_id long, links long, cluster long"))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "first_id", "cluster").withColumnRenamed("node", "first_id")
    results = stored(
        distinct.join(links, "first_id", "left").join(components, "first_id", "left")
        .select("label", "embedding", (F.col("ids") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component")))
    return (
        rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
        .join(results, ["label", "embedding"], "left")
        .select("vec_id",
                F.when(F.col("usable"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
                F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
