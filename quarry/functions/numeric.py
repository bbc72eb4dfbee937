"""Exact money arithmetic and rounded percentages.

Money arrives as doubles. Amounts are multiplied and summed as decimals (a double is
turned into the decimal of its shortest text form, so 11.95 stays 11.95) and rounded
half-up before they are handed back as doubles. That keeps totals independent of the
order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._util import as_col

#: Decimal type that holds a unit price exactly.
PRICE_DECIMAL = "decimal(27,15)"


def exact_amount(quantity, price) -> Column:
    """quantity × price as an exact decimal; NULL if either is NULL.

    The two types are as wide as Spark can multiply without cutting decimals.
    """
    return as_col(quantity).cast("decimal(10,0)") * as_col(price).cast(PRICE_DECIMAL)


def rounded_double(col, scale: int = 2) -> Column:
    """Round a decimal half-up to ``scale`` places and return it as a double."""
    return F.round(as_col(col), scale).cast("double")


def percentage(part, whole, scale: int = 2) -> Column:
    """100 × part / whole rounded half-up to ``scale`` places, computed in integers.

    For non-negative counts: floor((2·10^(scale+2)·part + whole) / (2·whole)) is the
    half-up rounded value in units of 10^-scale, so no intermediate rounding can push
    a value across a half. NULL when ``whole`` is 0 or NULL.
    """
    p = as_col(part).cast("long")
    w = as_col(whole).cast("long")
    unit = 10 ** (scale + 2)
    scaled = F.call_function("div", p * F.lit(2 * unit) + w, w * F.lit(2))
    return F.when(w > 0, scaled / F.lit(float(10**scale)))


def complement_percentage(part, whole, scale: int = 2) -> Column:
    """100 minus the rounded :func:`percentage`, exact to ``scale`` places."""
    p = as_col(part).cast("long")
    w = as_col(whole).cast("long")
    unit = 10 ** (scale + 2)
    scaled = F.call_function("div", p * F.lit(2 * unit) + w, w * F.lit(2))
    return F.when(w > 0, (F.lit(unit) - scaled) / F.lit(float(10**scale)))
