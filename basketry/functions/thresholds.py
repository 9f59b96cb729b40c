"""Support thresholds.

An itemset is frequent when it is held by at least ``min_count`` baskets, where
``min_count = max(1, ceil(N * s))`` is computed in double precision. So with
100 baskets and ``s = 0.07`` the product is just above 7 and a count of 7 fails.
The upper bound of a support band is exclusive and compared in doubles too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def support_count(n: int, support: float) -> int:
    """Smallest basket count that reaches ``support`` of ``n`` baskets."""
    if support is None or support <= 0:
        raise ValueError("support must be positive")
    return max(1, math.ceil(float(n) * float(support)))


def resolve_min_count(n: int, min_support: float | None, min_count: int | None) -> int:
    """Take exactly one of a support share and an absolute count."""
    if (min_support is None) == (min_count is None):
        raise ValueError("give exactly one of min_support and min_count")
    if min_count is not None:
        if min_count < 1:
            raise ValueError("min_count must be at least 1")
        return int(min_count)
    return support_count(n, min_support)


def check_max_len(max_len: int | None) -> None:
    """``None`` means no limit; a cap below one is an error."""
    if max_len is not None and max_len < 1:
        raise ValueError("max_len must be at least 1 (or None for no limit)")


def support_count_col(n: Column | str, *factors: float) -> Column:
    """``max(1, ceil(n * f1 * f2 ...))`` as a column, multiplied left to right."""
    prod = F.col(n) if isinstance(n, str) else n
    prod = prod.cast("double")
    for f in factors:
        prod = prod * F.lit(float(f))
    return F.greatest(F.lit(1).cast("long"), F.ceil(prod).cast("long"))
