"""Relational building blocks shared by the jobs."""

from farelens.operators.aggregates import (
    group_mean,
    null_profile,
)
from farelens.operators.filters import (
    near_minimum,
    reshape_columns,
)
from farelens.operators.joins import lookup_dimension, sized
from farelens.operators.keys import number_in_shuffled_order
from farelens.operators.ordering import seeded_hash
from farelens.operators.sets import union_distinct
from farelens.operators.windows import (
    descending_cumulative_counts,
    mean_of_present,
    previous_values,
    rows_at_group_max,
    share_within_group,
    top_fraction,
    top_ranked,
    value_histogram,
)

__all__ = [
    "value_histogram",
    "reshape_columns",
    "descending_cumulative_counts",
    "group_mean",
    "lookup_dimension",
    "mean_of_present",
    "near_minimum",
    "null_profile",
    "number_in_shuffled_order",
    "previous_values",
    "rows_at_group_max",
    "seeded_hash",
    "sized",
    "share_within_group",
    "top_fraction",
    "top_ranked",
    "union_distinct",
]
