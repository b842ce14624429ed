"""Text expressions: label decoding and sorted distinct lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursestats.schema import FUNDING_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace codes by their labels; values without a label pass through."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return c if expr is None else expr.otherwise(c)


def decode_funding(c: str | Column) -> Column:
    """Funding code shown as 'бюджет' (1) or 'контракт' (2); other values unchanged."""
    return decode_labels(c, FUNDING_LABELS)


def sorted_distinct_join(c: str | Column, sep: str = ", ") -> Column:
    """Aggregate: a group's distinct non-NULL strings in code-point order, joined.

    NULL when the group has no non-NULL value.  Spark compares strings by
    their UTF-8 bytes, which is code-point order.  Use it only where the
    number of distinct values per group is bounded (a dimension or a code
    list), because the set is held in memory per group.
    """
    values = F.array_sort(F.collect_set(_col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
