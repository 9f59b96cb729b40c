"""Revenue, recommendations, stable rules and weighted mining, against plain versions on small made-up receipts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from basketry.operators import condense, mining
from basketry.operators.containment import count_holding, holding_baskets
from basketry.plans import crash, offers, receipts

LINES = ("receipt_id long, line_no int, product_id long, quantity int, unit_price double, ts timestamp, loyalty_card string, "
         "channel string")


@pytest.fixture(scope="module")
def feed():
    """Lines with returns, voids, unknown products, a product on several lines, and copies at the end."""
    rng = random.Random(8)
    lines = []
    for receipt in range(400):
        day = dt.datetime(2014, 1, 1) + dt.timedelta(days=rng.randrange(365))
        bought = [1, 2, 3][: rng.randrange(4)] + rng.choices(range(4, 9), k=rng.randrange(1, 5))
        card = rng.choice([None, "a", "b", "B", "c "])
        for no, product in enumerate(bought, 1):
            lines.append((receipt, no, rng.choice([product] * 9 + [None]), rng.choice([1, 1, 1, 2, -1, 0]), product * 1.25, day, card,
                          rng.choice(["web", "store", None])))
    return lines + lines[:150]


@pytest.fixture(scope="module")
def lines(spark, feed):
    return spark.createDataFrame(feed, LINES).cache()


def plain_baskets(feed):
    found = defaultdict(set)
    for receipt, _, product, quantity, *_ in feed:
        if product is not None and quantity > 0:
            found[receipt].add(product)
    return found


def as_dict(df):
    return {tuple(r["itemset"]): r["freq"] for r in df.collect()}


def test_containment_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(k, rng.choices(range(9), k=rng.randrange(7)), k % 2) for k in range(80)] + [(80, None, 0)]
    sets = [(list(c), g) for n in (1, 2, 3) for c in combinations(range(10), n) for g in (0, 1)] + [([], 0), (None, 1)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<int>, part int")
    wanted = spark.createDataFrame(sets, "itemset array<int>, part int")
    got = {(r["basket_id"], tuple(r["itemset"])) for r in holding_baskets(baskets, wanted, group_cols=["part"]).collect()}
    assert got == {(k, tuple(s)) for k, items, part in rows for s, g in sets if s and items is not None and g == part and set(s) <= set(items)}
    counts = as_dict(count_holding(baskets, wanted.select("itemset").distinct()))
    assert counts == {tuple(s): n for s, g in sets if s and g == 0 and (n := sum(set(s) <= set(i or []) for _, i, _ in rows))}


def test_bundle_revenue_counts_copies_once_and_returns_never(lines, feed):
    baskets = offers.earning_baskets(lines)
    found = mining.fp_growth(baskets, min_support=0.03)
    rows = offers.itemset_revenue(baskets, found.where("size(itemset) >= 2")).collect()
    sold = defaultdict(float)
    for receipt, _, product, quantity, price, *_ in {line[:5] for line in feed}:
        if product is not None and quantity > 0:
            sold[receipt, product] += quantity * price
    held = plain_baskets(feed)
    assert len(rows) > 5
    for r in rows:
        own = [receipt for receipt, items in held.items() if set(r["itemset"]) <= items]
        revenue = sum(sold[receipt, product] for receipt in own for product in r["itemset"])
        assert r["freq"] == len(own) and abs(r["revenue"] - revenue) < 1e-6 and abs(r["revenue_share"] - revenue / sum(sold.values())) < 1e-9


def test_recommendations_equal_brute_force(spark):
    rules = [([1], [2], 0.5), ([1, 3], [2], 0.9), ([3], [4], 0.9), ([5], [1, 2], 1.0), ([7], [4], 0.3)]
    owned = {"x": [1, 3], "y": [1, 2, 3, 4], "z": [5, 7], "w": []}
    got = offers.recommend(spark.createDataFrame(list(owned.items()), "card string, items array<long>"),
                           spark.createDataFrame(rules, "antecedent array<long>, consequent array<long>, confidence double"), key="card")
    assert {tuple(r[c] for c in ("card", "product_id", "confidence", "rank")) for r in got.collect()} \
        == {("x", 2, 0.9, 1), ("x", 4, 0.9, 2), ("z", 4, 0.3, 1)}


def test_stable_rules_hold_in_every_quarter(lines, feed):
    held = plain_baskets(feed)
    quarter = {line[0]: (line[5].month + 2) // 3 for line in feed}
    baskets = receipts.quarterly_baskets(lines, 2014)
    rules = condense.association_rules(mining.fp_growth(baskets, min_support=0.05), len(held), min_confidence=0.4)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["min_confidence"], r["max_confidence"])
           for r in offers.stable_rules(baskets, rules, [1, 2, 3, 4], period="quarter", min_confidence=0.4).collect()}
    want = {}
    for r in rules.collect():
        x, both = set(r["antecedent"]), {*r["antecedent"], *r["consequent"]}
        given = [[items for k, items in held.items() if quarter[k] == q and x <= items] for q in (1, 2, 3, 4)]
        shares = [sum(both <= items for items in g) / len(g) if g else 0 for g in given]
        if min(shares) >= 0.4:
            want[tuple(r["antecedent"]), tuple(r["consequent"])] = (min(shares), max(shares))
    assert got == want and 0 < len(want) < rules.count()


def test_weighted_itemsets_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(k, [x for x in "abcde" if rng.random() < 0.6], Decimal(rng.randrange(1, 10 ** 6)) / 1000) for k in range(60)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<string>, weight decimal(20,3)")
    total = sum(w for *_, w in rows)
    want = {}
    for n in range(1, 6):
        for combo in combinations("abcde", n):
            own = [w for _, items, w in rows if set(combo) <= set(items)]
            if own and sum(own) >= total * Decimal("0.3"):
                want[combo] = (len(own), float(sum(own)))
    got = {tuple(r["itemset"]): (r["cases"], r["total"]) for r in mining.weighted_itemsets(baskets, min_share=Decimal("0.3")).collect()}
    assert got == want and len(want) > 5
    huge = baskets.withColumn("weight", (baskets.weight * 10 ** 12).cast("decimal(30,3)"))  # beyond 64 bits
    got = {tuple(r["itemset"]): r["cases"] for r in mining.weighted_itemsets(huge, min_share=Decimal("0.3")).collect()}
    assert got == {k: cases for k, (cases, _) in want.items()}
    assert mining.weighted_itemsets(baskets.limit(0), min_share=Decimal("0.3")).collect() == []


def test_case_weights_come_from_the_latest_release(spark):
    rows = [(1, 2010, "2.5"), (1, 2011, " 3.25 "), (2, 2010, "7"), (2, 2010, "7"), (3, 2010, "4"), (3, 2012, "unknown"), (4, 2010, "0.0"),
            (5, 2010, None), (6, 2010, "-1"), (7, 2010, "1e3")]
    df = spark.createDataFrame(rows, "case_num long, release_year int, weight string")
    assert {r["basket_id"]: r["weight"] for r in crash.case_weights(df).collect()} == {1: Decimal("3.25"), 2: Decimal("7.00")}


def test_approximate_counts_keep_their_bounds_with_skewed_chunks(spark):
    rng = random.Random(9)
    rows = [(k, [x for x in range(8) if rng.random() < (0.5 if k % 4 == x % 4 else 0.1)]) for k in range(4000)]
    rows += [(4 * k, [0, 1, 2]) for k in range(1000, 2000)]  # all in one chunk
    baskets = spark.createDataFrame(rows, "basket_id long, items array<int>")
    exact = as_dict(mining.fp_growth(baskets, min_count=1))
    eps, support = 0.03, 0.08
    got = {tuple(r["itemset"]): r["est_freq"] for r in mining.approx_itemsets(baskets, min_support=support, eps=eps, num_chunks=4).collect()}
    n = len(rows)
    assert all(exact[x] - eps * n <= f <= exact[x] for x, f in got.items()) and any(f < exact[x] for x, f in got.items())
    assert {x for x, f in exact.items() if f >= support * n} <= got.keys() <= {x for x, f in exact.items() if f >= (support - eps) * n}


def test_approximate_counts_do_not_search_rare_long_baskets(spark):
    # 45 equal baskets share 2^40 itemsets, all of them too rare to be listed.
    rows = [(k, [1, 2]) for k in range(3955)] + [(k, list(range(100, 140))) for k in range(3955, 4000)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<int>")
    found = mining.approx_itemsets(baskets, min_support=0.1, eps=0.01).collect()
    assert {tuple(r["itemset"]): r["est_freq"] for r in found} == {(1,): 3955, (2,): 3955, (1, 2): 3955}


def test_channels_are_mined_with_every_receipt_that_names_them(spark, lines, feed, tmp_path):
    lines.selectExpr("*", "1 AS store_id").write.parquet(str(tmp_path / "receipt_lines.parquet"))
    got = {(r["channel"], tuple(r["itemset"])): r["freq"] for r in receipts.store_itemsets_by_channel(spark, str(tmp_path)).collect()}
    held = plain_baskets(feed)
    for channel in ("web", "store"):
        own = [held[k] for k in {line[0] for line in feed if line[7] == channel} if k in held]
        for n in (1, 2):
            for combo in combinations(range(1, 9), n):
                count = sum(set(combo) <= items for items in own)
                assert got.get((channel, combo)) == (count if count >= 0.05 * len(own) else None)
