"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``). Spark sizes the sketch
  from the relative standard deviation: 0.01 selects 2^14 registers (~13 KB per group),
  whose error is about 0.8%, so a 5% bound sits more than six deviations out. Small
  groups are counted almost exactly by the sketch's linear-counting range.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``); accuracy A gives a
  rank error of at most n / A.

Both are partial aggregates: each task builds a sketch of its rows, and only sketches
cross the shuffle, so a hot key costs one sketch per task rather than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._util import as_col

#: Relative standard deviation requested from HyperLogLog++ for a 5% error bound.
DISTINCT_RSD = 0.01
#: percentile_approx accuracy for a 1% rank-error bound (ten times tighter than asked).
QUANTILE_ACCURACY = 1000


def approx_distinct(col, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values, as a double (0 for no rows)."""
    return F.coalesce(F.approx_count_distinct(as_col(col), rsd), F.lit(0)).cast("double")


def approx_quantiles(col, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values whose ranks are within n / accuracy of the exact quantile ranks."""
    return F.percentile_approx(as_col(col), list(probabilities), accuracy)
