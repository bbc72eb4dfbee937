"""Reusable operators over DataFrames: relational, data quality and sketches."""

from quarry.operators.quality import (
    age_bands,
    conform_schema,
    describe_columns,
    drop_nulls,
    drop_sentinel,
    null_profile,
    schema_mismatches,
    validate_schema,
)
from quarry.operators.relational import (
    count_where,
    distinct_count,
    distinct_count_expr,
    filter_all_flags,
    filter_any_equals,
    group_conditional_rate,
    group_count,
    most_frequent,
    row_count,
    top_k,
    top_k_lookup,
)
from quarry.operators.sketches import approx_distinct, approx_quantiles

__all__ = [
    "age_bands",
    "approx_distinct",
    "approx_quantiles",
    "conform_schema",
    "count_where",
    "describe_columns",
    "distinct_count",
    "distinct_count_expr",
    "drop_nulls",
    "drop_sentinel",
    "filter_all_flags",
    "filter_any_equals",
    "group_conditional_rate",
    "group_count",
    "most_frequent",
    "null_profile",
    "row_count",
    "schema_mismatches",
    "top_k",
    "top_k_lookup",
    "validate_schema",
]
