"""The commonest itemsets against counting every subset of every basket."""

from collections import Counter
from itertools import combinations

import pytest

from basketry.operators.condense import top_k_itemsets

BASKETS = [[1, 2, 3], [1, 2, 3], [1, 2, 4], [2, 3], [1, 3, 4], [5], [4, 5], [2, 2, 3, 5]]


@pytest.mark.parametrize(("k", "min_size"), [(1, 2), (4, 2), (7, 2), (100, 2), (5, 1), (3, 3)])
def test_top_itemsets_with_ties_and_with_fewer_than_asked(spark, k, min_size):
    counts = Counter(c for b in BASKETS for n in range(min_size, 5) for c in combinations(sorted(set(b)), n))
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    baskets = spark.createDataFrame([(k, b) for k, b in enumerate(BASKETS)], "basket_id long, items array<long>")
    got = top_k_itemsets(baskets, k=k, min_size=min_size, start_support=0.9).orderBy("rank").collect()
    assert [(tuple(r["itemset"]), r["freq"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
