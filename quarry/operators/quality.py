"""Data-quality operators: profiling, NULL handling, schema checks and conforming casts.

Profiles are computed in a single aggregation pass and then unpivoted with ``inline``,
so a table with hundreds of columns is still read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from quarry.functions._util import as_col
from quarry.functions.casts import lenient_cast, lost_by_cast


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows holding NULL (or NaN) in any listed column."""
    return df.na.drop(how="any", subset=list(subset))


def drop_sentinel(df: DataFrame, col, token: str = "NULL") -> DataFrame:
    """Drop rows whose value is exactly ``token`` (case-sensitive, untrimmed) or NULL."""
    return df.where(as_col(col).cast("string") != F.lit(token))


def age_bands(age, adult_from: int = 18, adult_to: int = 65, unknown_label: str | None = None) -> Column:
    """'Minor' below ``adult_from``, 'Adult' up to ``adult_to`` inclusive, else 'Senior'.

    A NULL age falls through to 'Senior' unless ``unknown_label`` is given.
    """
    a = as_col(age)
    band = F.when(a < adult_from, "Minor").when(a <= adult_to, "Adult")
    if unknown_label is not None:
        band = band.when(a.isNull(), unknown_label)
    return band.otherwise("Senior")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` and ``null_count``, in one pass.

    NaN, empty text and the text 'NULL' are values, not NULLs.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    counts = df.agg(*[F.count_if(as_col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, in one pass.

    Numeric columns give double statistics. When any column is text, min and max compare
    as text and are returned as strings, and mean and deviation cover the values that
    read as numbers. The deviation is NULL below two values.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    all_numeric = all(isinstance(f.dataType, NumericType) for f in fields)
    aggs = []
    for i, f in enumerate(fields):
        c = as_col(f.name)
        num = c.cast("double") if isinstance(f.dataType, NumericType) else c.try_cast("double")
        if all_numeric:
            lo, hi = F.min(num), F.max(num)
        else:
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
        aggs += [
            F.count(c).alias(f"c{i}"),
            F.avg(num).alias(f"m{i}"),
            F.stddev_samp(num).alias(f"s{i}"),
            lo.alias(f"lo{i}"),
            hi.alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"c{i}").cast("long").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return stats.select(F.inline(rows))


def schema_mismatches(df: DataFrame, expected: StructType) -> list[tuple[str, str, str | None]]:
    """(name, expected type, actual type or None) for each expected column that differs.

    Names are compared case-sensitively; extra columns are ignored. This reads only the
    schema, not the data.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in expected.fields:
        got = actual.get(f.name)
        if got is None:
            out.append((f.name, f.dataType.simpleString(), None))
        elif got != f.dataType:
            out.append((f.name, f.dataType.simpleString(), got.simpleString()))
    return out


def validate_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Report columns whose type differs from ``expected`` or that are missing.

    Columns: ``column_name``, ``expected_type``, ``actual_type`` (NULL when missing) and
    ``lost_values``: non-NULL values that :func:`conform_schema` would turn NULL (0 for a
    missing column). All counts come from one aggregation pass.
    """
    spark = df.sparkSession
    out_schema = "column_name string, expected_type string, actual_type string, lost_values bigint"
    mismatches = schema_mismatches(df, expected)
    if not mismatches:
        return spark.createDataFrame([], out_schema)
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    aggs = []
    for i, (name, _, got) in enumerate(mismatches):
        if got is None:
            aggs.append(F.lit(0).cast("long").alias(f"l{i}"))
        else:
            aggs.append(F.count_if(lost_by_cast(as_col(name), actual[name], wanted[name])).alias(f"l{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(exp).alias("expected_type"),
                F.lit(got).cast("string").alias("actual_type"),
                F.col(f"l{i}").cast("long").alias("lost_values"),
            )
            for i, (name, exp, got) in enumerate(mismatches)
        ]
    )
    return counts.select(F.inline(rows))


def conform_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Cast only the columns whose type differs; keep column order and extra columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    casts = {
        f.name: lenient_cast(as_col(f.name), actual[f.name], f.dataType)
        for f in expected.fields
        if f.name in actual and actual[f.name] != f.dataType
    }
    return df.withColumns(casts) if casts else df
