"""Text column expressions: lenient number reading, score parsing and token splitting.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and
never raise on bad input under ANSI mode: unreadable text becomes NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._util import as_col

#: A plain base-10 integer: optional sign, then ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
#: A plain decimal number: optional sign, digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_space(col) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(as_col(col), r"^\s+|\s+$", "")


def int_from_text(col) -> Column:
    """Read text as a 32-bit integer: sign and digits only, NULL otherwise or on overflow."""
    c = as_col(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def truncated_int_from_text(col, target: str = "int") -> Column:
    """Read trimmed decimal text and truncate it toward zero to a 32-bit integer.

    '34.7' gives 34, '-34.7' gives -34, ' 33 ' gives 33; text that is not a plain decimal
    number, or whose whole part does not fit in ``target`` (32 bits by default), gives
    NULL. The whole part is
    cut out of the text itself, so no floating-point rounding is involved.
    """
    c = as_col(col)
    t = strip_space(c)
    whole = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    # Plain integer text takes Spark's own fast cast; only the rest goes through the regexes.
    return F.coalesce(c.try_cast(target), F.when(t.rlike(DECIMAL_TEXT), F.concat(sign, whole).try_cast(target)))


def double_from_decimal_text(col) -> Column:
    """Read trimmed plain decimal text as a double; anything else (empty, NaN, 1e3) is NULL."""
    t = strip_space(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def year_from_text(col, sep: str = ",", piece: int = 2) -> Column:
    """The year of a date written like 'Jan 5, 1999': the second comma-separated piece.

    The piece is trimmed and read as a base-10 integer; no comma, a non-integer piece or
    a value beyond 32 bits gives NULL. 'Jan 5-6, 1999' gives 1999, 'unknown' NULL.
    """
    part = F.get(F.split(as_col(col), re.escape(sep)), piece - 1)
    return int_from_text(strip_space(part))


def strip_suffix(col, suffix: str) -> Column:
    """Remove ``suffix`` only where it ends the text."""
    return F.regexp_replace(as_col(col), re.escape(suffix) + r"\z", "")


def parse_score(col, suffix: str) -> Column:
    """A score such as '8.5/10': drop the final suffix and read the rest as a double.

    The suffix is anchored at the end, so '87/100' is not mistaken for '/10'; the value is
    not rescaled. Empty or unreadable text gives NULL.
    """
    return double_from_decimal_text(strip_suffix(col, suffix))


def replace_text(col, old: str, new: str) -> Column:
    """Literal (not pattern) replacement of every occurrence of ``old``."""
    return F.replace(as_col(col), F.lit(old), F.lit(new))


def split_tokens(col, sep: str = "|") -> Column:
    """Split at every occurrence of a literal separator, keeping empty tokens."""
    return F.split(as_col(col), re.escape(sep), -1)


def explode_delimited(col, sep: str = "|") -> Column:
    """One row per token; NULL text gives no row and repeated tokens repeat."""
    return F.explode(split_tokens(col, sep))
