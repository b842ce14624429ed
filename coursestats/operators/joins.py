"""Joins of the activity logs to the department dimension and to small derived tables.

The department dimension does not grow with the logs, so the join keeps the
logs where they are and ships the dimension to every task.  Broadcasting is
never assumed: the dimension's row count is checked first, and above the
bound the join falls back to a shuffle join that adaptive execution can still
re-plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.functions.numbers import int_or_null

# Largest dimension, in rows, that is shipped whole to every task.  A
# two-column row of an id and a short name takes well under 100 bytes, so
# the bound keeps a broadcast table below about 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

# Key hashes are marked in a bitmap of this many bits (16 MB), kept in pieces of 32,768 bits.
KEY_BITS = 2**27
PIECE_BITS = 2**15


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting runs a job over ``df``; use it on stored dimensions (where the
    count comes from file footers) or on small materialised tables.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def depart_key(depart: str | Column = "depart") -> Column:
    """The department text read as an integer key ('07' and '7' both give 7).

    Text that is not an integer gives NULL and so joins nothing.
    """
    return int_or_null(depart)


def with_department(
    logs: DataFrame,
    departments: DataFrame,
    how: str = "inner",
    name_only: bool = True,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Logs joined to departments where ``depart`` read as an integer equals ``id``.

    ``how='inner'`` drops rows whose department is NULL or unknown;
    ``how='left'`` keeps them with a NULL ``department_name``.  The result has
    the columns of ``logs`` plus ``department_name`` (and ``dept_id`` when
    ``name_only`` is False).  Department ids are unique, so the join never
    multiplies log rows.
    """
    dims = departments.select(
        F.col("id").cast("long").alias("dept_id"), F.col("department_name")
    )
    dims = bounded_broadcast(dims, max_rows)
    joined = logs.join(dims, depart_key(logs["depart"]).cast("long") == dims["dept_id"], how)
    return joined.drop("dept_id") if name_only else joined


def enriched_logs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per log row: ``userid``, ``courseid`` and its department name or NULL."""
    return with_department(
        logs.select("userid", "courseid", "depart"), departments, how="left"
    ).select("userid", "courseid", "department_name")


def rows_of_top_group(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals that of the one-row table ``top``.

    ``top`` holds at most one row by construction (a ``limit(1)``), so it is
    broadcast without a count.  NULL keys never match.
    """
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def with_possible_match(rows: DataFrame, others: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """``rows`` with the flag ``alias``, false only where no row of ``others`` has the same ``keys``.

    A few rows without a match are flagged too, so a join has to follow; but only flagged
    rows need to be shuffled for it.  Every task gets a bitmap of the hashes of ``others``,
    whose size is bounded however many rows there are.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    piece, place = F.floor(bit / PIECE_BITS).cast("int"), F.pmod(bit, F.lit(PIECE_BITS))
    bitmap = (others.select(piece.alias("_piece"), place.alias("_place")).repartition("_piece")
              .groupBy("_piece").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, CAST(_place DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    marked = rows.withColumns({"_piece": piece, "_place": place}).join(F.broadcast(bitmap), "_piece", "left")
    flag = F.getbit(byte, F.pmod("_place", F.lit(8)).cast("int")) == 1
    return marked.select(*rows.columns, F.coalesce(flag, F.lit(False)).alias(alias))
