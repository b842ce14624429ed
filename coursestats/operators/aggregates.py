"""Aggregation patterns that hold up under skewed keys.

Every operator here aggregates partially inside each task before the shuffle,
so a key that holds a third of all rows still sends one small record per task
and per key across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_count_by(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per group of ``keys``.

    Spark plans this as a group-by on ``keys`` and ``col`` followed by a count,
    so a hot group is spread over tasks by its distinct values.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def groups_with_many(df: DataFrame, key: str, col: str | Column, more_than: int = 1) -> DataFrame:
    """The ``key`` values whose rows carry more than ``more_than`` distinct non-NULL ``col``."""
    return (
        df.groupBy(key)
        .agg(F.count_distinct(col).alias("_n"))
        .where(F.col("_n") > more_than)
        .select(key)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under ``order``; Spark keeps a k-row heap per task."""
    return df.orderBy(*order).limit(k)


def argmax_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, pick: str, pick_alias: str | None = None
) -> DataFrame:
    """Per group, the ``pick`` value of the row with the largest non-NULL ``measure``.

    Ties go to the smallest ``pick``.  Computed as a max over a
    (measure, -pick) pair, an aggregate that combines inside each task, so
    no group is ever gathered into one task.  Rows with a NULL measure or
    pick are ignored; groups without such rows are absent.
    """
    best = F.max(F.struct(F.col(measure).alias("m"), (-F.col(pick).cast("long")).alias("p")))
    return (
        df.where(F.col(measure).isNotNull() & F.col(pick).isNotNull())
        .groupBy(*keys)
        .agg(best.alias("_best"))
        .select(
            *keys,
            (-F.col("_best.p")).cast(df.schema[pick].dataType).alias(pick_alias or pick),
            F.col("_best.m").alias(measure),
        )
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1 in ``rank_col``.

    Filtering a ``row_number`` by a constant lets Spark insert a per-task
    group limit before the shuffle, so each task ships at most ``k`` rows per
    group however large the group is.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
