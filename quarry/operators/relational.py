"""Relational building blocks: filters, a top-k lookup, counts and top-k.

Each returns a lazy DataFrame. Nothing is collected; scalar answers are one-row frames.
Grouped aggregates are plain ``groupBy().agg()`` so Spark does map-side partial
aggregation before the shuffle, which also absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions._util import as_col


def _cols(names) -> list[Column]:
    if isinstance(names, (str, Column)):
        names = [names]
    return [as_col(n) for n in names]


# -- filters ---------------------------------------------------------------------------


def filter_any_equals(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Keep rows where any listed column equals ``value``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(as_col(c) == F.lit(value), F.lit(False))
    return df.where(cond)


def filter_all_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Keep rows where every listed boolean column is true."""
    cond = F.lit(True)
    for c in flags:
        cond = cond & F.coalesce(as_col(c), F.lit(False))
    return df.where(cond)


# -- joins -------------------------------------------------------------------------------


def top_k_lookup(df: DataFrame, order: Sequence[Column], k: int, dim: DataFrame, key: str) -> DataFrame:
    """Take the first ``k`` rows of ``df`` in ``order``, then attach ``dim``'s columns.

    The limit comes first, so ids missing from ``dim`` leave fewer than ``k`` rows. Spark
    sees how small the limited side is and broadcasts it where it fits.
    """
    top = df.orderBy(*order).limit(k)
    return dim.join(top, on=key, how="inner")


# -- aggregates --------------------------------------------------------------------------


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count_expr(col) -> Column:
    """Number of distinct values with NULL counted as one more value."""
    c = as_col(col)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def distinct_count(df: DataFrame, col, name: str = "distinct_count") -> DataFrame:
    """Distinct values of ``col``; NULL counts as one value (as SELECT DISTINCT does)."""
    return df.agg(F.coalesce(distinct_count_expr(col), F.lit(0)).cast("long").alias(name))


def count_where(df: DataFrame, predicate: Column, name: str = "matches") -> DataFrame:
    """Rows for which the predicate is true (NULL is not a match)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def group_count(df: DataFrame, keys, col=None, name: str = "count") -> DataFrame:
    """Rows (or non-NULL values of ``col``) per group; a NULL key is a group of its own."""
    counted = F.count(F.lit(1)) if col is None else F.count(as_col(col))
    return df.groupBy(*_cols(keys)).agg(counted.alias(name))


def group_conditional_rate(df: DataFrame, keys, predicate: Column) -> DataFrame:
    """Rows, hits and hit ratio per group; a NULL predicate is a miss."""
    hits = F.count_if(F.coalesce(predicate, F.lit(False)))
    return (
        df.groupBy(*_cols(keys))
        .agg(F.count(F.lit(1)).alias("rows"), hits.alias("hits"))
        .withColumn("rate", F.try_divide(F.col("hits"), F.col("rows")))
    )


# -- ordering ----------------------------------------------------------------------------


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """First ``k`` rows of an ordering; the order must end in a unique tie-breaker.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so only k rows per partition move. ``k=None`` sorts all.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def most_frequent(df: DataFrame, key: str, col=None, name: str = "count") -> DataFrame:
    """The single largest group with its size; ties go to the smallest key, NULL last."""
    counts = group_count(df, key, col, name)
    return counts.orderBy(F.col(name).desc(), as_col(key).asc_nulls_last()).limit(1)
