"""Comparing the members of many small regions, with large regions cut into blocks.

Near-copy search puts rows into regions and compares rows that share one.  A region
may hold any share of all rows, so it is never handled whole: its rows are dealt to
blocks of bounded size, and every pair of blocks becomes a group of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_regions(rows: DataFrame, region: list[str]) -> DataFrame:
    """``rows`` whose region holds at least two of them, with the region's ``region_rows``."""
    sizes = rows.groupBy(*region).agg(F.count(F.lit(1)).alias("region_rows")).where("region_rows > 1")
    return rows.join(sizes, region)


def block_pairs(
    rows: DataFrame, member: Column, block_rows: int,
    linked: Column | None = None, linked_rows: Column | None = None,
) -> DataFrame:
    """``rows`` repeated once for each pair of blocks that theirs is part of.

    Adds ``block`` (the row's own) and ``block_a`` <= ``block_b`` (the pair).  Group by
    the region and the pair; within a group of two blocks only rows of different
    blocks still need comparing.

    Rows for which ``linked`` holds, ``linked_rows`` of each region and never all of
    them, need no comparing with one another: they get blocks of their own, which are
    paired with the blocks of the other rows only.
    """
    linked = F.lit(False) if linked is None else linked
    linked_rows = F.lit(0) if linked_rows is None else linked_rows
    dealt = F.pmod(F.xxhash64(member), F.when(linked, F.col("_linked")).otherwise(F.col("_blocks")))
    partners = F.col("_blocks") + F.when(linked, 0).otherwise(F.col("_linked"))
    return (
        rows.withColumn("_blocks", F.ceil((F.col("region_rows") - linked_rows) / block_rows).cast("int"))
        .withColumn("_linked", F.ceil(linked_rows / block_rows).cast("int"))
        .withColumn("block", (dealt + F.when(linked, F.col("_blocks")).otherwise(0)).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumn("block_a", F.least("block", "_other"))
        .withColumn("block_b", F.greatest("block", "_other"))
        .drop("_blocks", "_linked", "_other"))


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the first index that each index can reach."""
    reach = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        nearer = np.where(linked, reach[None, :], len(linked)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == reach).all():
            return reach
        reach = nearer
