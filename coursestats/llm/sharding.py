"""Cutting a corpus into shards of nearly equal size without parting equal texts.

Equal texts share a hash and so lie in the same cell of an ordered row of hash cells.
The cells are the groups that are never split.  A binary search finds the smallest
capacity at which the cells, taken in order, fit into the wanted number of shards, and
the cuts are made within it, as evenly as the cells allow.  Only the cells' sizes reach the driver: their number
is a parameter and does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.workspace import stored

CELLS = 65_536
# Rows numbered together when places in a shard are given out.
CHUNK_ROWS = 4096


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity at which ``sizes``, taken in order, fit into ``shards`` shards."""
    ends = np.cumsum(sizes)

    def fits(capacity: int) -> bool:
        before = 0
        for _ in range(shards):
            last = int(np.searchsorted(ends, before + capacity, side="right"))
            if last == len(ends):
                return True
            before = int(ends[last - 1]) if last else 0
        return False

    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _cuts_between(ends: np.ndarray, shards: int, least: int, most: int) -> list[int] | None:
    """Cuts that give every shard a size from ``least`` to ``most``, or None."""
    first = np.searchsorted(ends, ends - most, side="left")
    last = np.searchsorted(ends, ends - least, side="right")
    reachable = [np.arange(len(ends)) == 0]
    for _ in range(shards):
        before = np.concatenate([[0], np.cumsum(reachable[-1])])
        reachable.append(before[last] > before[np.minimum(first, last)])
    if not reachable[-1][-1]:
        return None
    cuts, at = [], len(ends) - 1
    for step in reversed(reachable[1:-1]):
        at = int(first[at] + np.flatnonzero(step[first[at]:last[at]])[-1])
        cuts.append(at)
    return cuts[::-1]


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard after the first, for the smallest possible largest shard.

    Among the cuts that keep to that capacity, those with the largest smallest shard are
    chosen, so no shard at the end is left short.  With fewer groups than shards some
    cuts coincide and the shards between them stay empty.
    """
    if not len(sizes):
        return []
    groups = np.asarray(sizes, dtype="int64")
    ends = np.concatenate([[0], np.cumsum(groups)])
    capacity = smallest_capacity(groups, shards)
    low, high = 0, int(ends[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if _cuts_between(ends, shards, middle, capacity) else (low, middle - 1)
    return _cuts_between(ends, shards, low, capacity) or []


def assign_shards(documents: DataFrame, shards: int = 24, cells: int = CELLS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the UTF-8 bytes of the text plus 8 for the id; a NULL text has no
    bytes and is kept with the empty ones.  ``slot`` numbers a shard's documents from
    0 without gaps.  Repeated rows each get a slot; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        F.col("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).alias("cell"),
        F.monotonically_increasing_id().alias("row_no"),
    ))
    cell_sizes = sorted(tuple(r) for r in rows.groupBy("cell").agg(F.sum("size")).collect())
    firsts = [cell for cell, _ in cell_sizes] + [cells]
    cuts = [firsts[i] for i in even_cuts([size for _, size in cell_sizes], shards)]
    shard = sum((F.col("cell") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    rows = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), "row_no",
                       F.expr(f"row_no div {CHUNK_ROWS}").alias("chunk"))
    chunks = rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "shard", "chunk",
        "sum(n) OVER (PARTITION BY shard ORDER BY chunk) - n AS before")
    placed = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, chunk ORDER BY row_no) - 1 AS place")
    return placed.join(chunks, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
