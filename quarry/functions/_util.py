from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a Column or a column name (names with spaces or dots are taken literally)."""
    if isinstance(col, Column):
        return col
    return F.col(quote(col))


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, hyphens, dots and parentheses are safe."""
    return "`" + name.replace("`", "``") + "`"
