"""Reusable operators: dimension joins, aggregations, top-k and table maintenance."""

from coursestats.operators.aggregates import (
    argmax_per_group,
    distinct_count_by,
    groups_with_many,
    top_k,
    top_k_per_group,
)
from coursestats.operators.joins import (
    bounded_broadcast,
    depart_key,
    enriched_logs,
    rows_of_top_group,
    with_department,
)

__all__ = [
    "argmax_per_group",
    "bounded_broadcast",
    "depart_key",
    "distinct_count_by",
    "enriched_logs",
    "groups_with_many",
    "rows_of_top_group",
    "top_k",
    "top_k_per_group",
    "with_department",
]
