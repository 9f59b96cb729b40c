"""Seeded, partition-independent Bernoulli sampling of baskets.

Sample ``j`` holds a basket when the first 8 hex digits of
``md5('seed:j:basket_id')``, read as an unsigned number, are below
``floor(p * 2^32)``. The decision depends only on the seed, the sample and the
basket key, never on partitioning, row order or machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.itemsets import as_col


def sample_hash(seed: int, sample_id: Column | str, basket_id: Column | str) -> Column:
    text = F.concat_ws(":", F.lit(str(int(seed))), as_col(sample_id).cast("string"),
                       as_col(basket_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def sample_cutoff(p: float) -> int:
    if not 0 < p <= 1:
        raise ValueError("sample probability p must be in (0, 1]")
    return math.floor(p * 2 ** 32)


def in_sample(seed: int, sample_id: Column | str, basket_id: Column | str, p: float) -> Column:
    return sample_hash(seed, sample_id, basket_id) < F.lit(sample_cutoff(p))
