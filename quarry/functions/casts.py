"""Lenient casts: bad values become NULL instead of failing the job under ANSI mode.

Rules: text to an integer goes through the decimal reading of
:func:`quarry.functions.text.truncated_int_from_text`, so '34.7' gives 34; text to a
floating type is read by Spark's number parser (which trims spaces); fractional
numbers truncate toward zero; values outside the target range give NULL; numbers become
booleans as "non-zero"; booleans become 1 and 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from quarry.functions._util import as_col
from quarry.functions.text import truncated_int_from_text

_NUMERIC = (IntegralType, DecimalType, DoubleType, FloatType)


def lenient_cast(col, from_type: DataType, to_type: DataType) -> Column:
    """Cast ``col`` of ``from_type`` to ``to_type`` without ever raising."""
    c = as_col(col)
    if from_type == to_type:
        return c
    target = to_type.simpleString()
    if isinstance(to_type, BooleanType):
        if isinstance(from_type, _NUMERIC):
            return c != F.lit(0)
        return c.try_cast("boolean")
    if isinstance(to_type, IntegralType):
        if isinstance(from_type, StringType):
            return truncated_int_from_text(c, target)
        if isinstance(from_type, BooleanType):
            return c.cast(target)
        if isinstance(from_type, (DoubleType, FloatType)):
            return F.when(~F.isnan(c), c.try_cast(target))
        return c.try_cast(target)
    if isinstance(to_type, (DoubleType, FloatType)) and isinstance(from_type, StringType):
        return c.try_cast(target)
    return c.try_cast(target)


def lost_by_cast(col, from_type: DataType, to_type: DataType) -> Column:
    """True where a non-NULL value would become NULL under :func:`lenient_cast`."""
    c = as_col(col)
    return c.isNotNull() & lenient_cast(c, from_type, to_type).isNull()
