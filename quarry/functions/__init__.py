"""Column expressions used across the analyses, all built from Spark SQL functions."""

from quarry.functions.casts import lenient_cast, lost_by_cast
from quarry.functions.numeric import complement_percentage, exact_amount, percentage, rounded_double
from quarry.functions.temporal import (
    as_utc_timestamp,
    epoch_seconds,
    format_duration,
    seconds_between,
    utc_date,
    utc_date_from_epoch,
    utc_timestamp_from_text,
    utc_year_from_epoch,
)
from quarry.functions.text import (
    double_from_decimal_text,
    explode_delimited,
    int_from_text,
    parse_score,
    replace_text,
    split_tokens,
    strip_space,
    strip_suffix,
    truncated_int_from_text,
    year_from_text,
)

__all__ = [
    "as_utc_timestamp",
    "complement_percentage",
    "double_from_decimal_text",
    "epoch_seconds",
    "exact_amount",
    "explode_delimited",
    "format_duration",
    "int_from_text",
    "lenient_cast",
    "lost_by_cast",
    "parse_score",
    "percentage",
    "replace_text",
    "rounded_double",
    "seconds_between",
    "split_tokens",
    "strip_space",
    "strip_suffix",
    "truncated_int_from_text",
    "utc_date",
    "utc_date_from_epoch",
    "utc_timestamp_from_text",
    "utc_year_from_epoch",
    "year_from_text",
]
