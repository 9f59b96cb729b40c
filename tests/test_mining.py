"""Golden and property tests of the miners on small hand-made baskets."""

import random
from itertools import combinations

import pytest

from basketry.operators import candidates as C
from basketry.operators import condense, mining
from basketry.operators.bit_columns import few_item_patterns
from basketry.operators.levelwise import Limits, _count_pairs, _few_items, compress, count_itemsets
from basketry.operators.patterns import frequent_patterns

WORKED = [[1, 2, 3, 4, 5], [1, 2, 4, 5, 6], [1, 2, 5, 7, 6], [1, 2, 4, 7, 6], [1, 2, 5, 7, 6]]
WORKED_AT_3 = (
    "1:5 2:5 4:3 5:4 6:4 7:3 12:5 14:3 15:4 16:4 17:3 24:3 25:4 26:4 27:3 56:3 67:3 "
    "124:3 125:4 126:4 127:3 156:3 167:3 256:3 267:3 1256:3 1267:3")
LETTERS = ["a b c d e f", "a b c", "d e f", "a b g", "j k i a d", "f a d k i"]
PATHS = ["f c a m p", "f c a m p", "f c a b m", "f b", "c b p"]


def expected(text):
    out = {}
    for tok in text.split():
        items, freq = tok.split(":")
        out[tuple(int(c) for c in items)] = int(freq)
    return out


def baskets(spark, rows, typ="bigint"):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"basket_id long, items array<{typ}>")


def letters(spark, lines):
    return baskets(spark, [line.split() for line in lines], "string")


def as_dict(df):
    return {tuple(r["itemset"]): r["freq"] for r in df.collect()}


def brute_force(rows, min_count, max_len=None):
    sets = [set(r) for r in rows if r is not None]
    items = sorted({i for s in sets for i in s})
    out = {}
    for k in range(1, (max_len or len(items)) + 1):
        found = False
        for combo in combinations(items, k):
            f = sum(1 for s in sets if set(combo) <= s)
            if f >= min_count:
                out[combo] = f
                found = True
        if not found:
            break
    return out


def test_worked_example_has_27_itemsets(spark):
    got = as_dict(mining.fp_growth(baskets(spark, WORKED), min_count=3))
    assert got == expected(WORKED_AT_3)
    assert as_dict(mining.fp_growth(baskets(spark, WORKED), min_support=0.6)) == got


def test_worked_example_limits(spark):
    df = baskets(spark, WORKED)
    capped = as_dict(mining.fp_growth(df, min_count=3, max_len=2))
    assert len(capped) == 17 and all(len(k) <= 2 for k in capped)
    band = as_dict(mining.fp_growth(df, min_count=3, max_support=1.0))
    assert band == expected("4:3 5:4 6:4 7:3 56:3 67:3")


def test_letters_and_paths(spark):
    got = as_dict(mining.fp_growth(letters(spark, LETTERS), min_count=3))
    assert got == {("a",): 5, ("b",): 3, ("d",): 4, ("f",): 3, ("a", "b"): 3, ("a", "d"): 3, ("d", "f"): 3}
    assert len(as_dict(mining.fp_growth(letters(spark, LETTERS), min_count=2))) == 29
    paths = as_dict(mining.fp_growth(letters(spark, PATHS), min_count=3))
    assert len(paths) == 18 and paths[("a", "c", "f", "m")] == 3


def test_all_exact_miners_agree(spark):
    df = baskets(spark, WORKED)
    want = expected(WORKED_AT_3)
    assert as_dict(mining.apriori(df, min_count=3)) == want
    assert as_dict(mining.fp_growth(df, min_count=3, method="mllib")) == want
    for chunks in (1, 2, 8):
        assert as_dict(mining.son(df, num_chunks=chunks, min_count=3)) == want
    small = as_dict(mining.small_itemsets(df, min_count=3))
    assert small == {k: v for k, v in want.items() if len(k) <= 3}


def test_sampled_mining_at_full_sample_is_exact(spark):
    df = baskets(spark, WORKED)
    got = as_dict(mining.sampled_mining(df, p=1.0, n_p=1, min_support=0.6, relax=1.0, seed=7))
    assert got == expected(WORKED_AT_3)


def test_thresholds_follow_double_arithmetic(spark):
    # 100 baskets, 7 of them holding item 1: 100 * 0.07 is just above 7.
    rows = [[1]] * 7 + [[2]] * 93
    assert (1,) not in as_dict(mining.fp_growth(baskets(spark, rows), min_support=0.07))
    assert (1,) in as_dict(mining.fp_growth(baskets(spark, rows), min_count=7))


def test_empty_and_null_baskets(spark):
    assert mining.fp_growth(baskets(spark, [[1], [], []]), min_support=0.5).count() == 0
    assert as_dict(mining.fp_growth(baskets(spark, [[1], None, None]), min_support=0.5)) == {(1,): 1}
    assert mining.fp_growth(baskets(spark, [[1]]), min_count=2).count() == 0
    with pytest.raises(ValueError):
        mining.fp_growth(baskets(spark, WORKED), min_count=3, max_len=0)


def test_item_order_and_repeats_do_not_matter(spark):
    got = as_dict(mining.fp_growth(letters(spark, ["a b", "b a a"]), min_count=2))
    assert got == {("a",): 2, ("b",): 2, ("a", "b"): 2}


def test_random_baskets_match_brute_force(spark):
    import random
    rng = random.Random(5)
    rows = [rng.sample(range(12), rng.randint(0, 7)) for _ in range(60)] + [None]
    df = baskets(spark, rows)
    for mc in (4, 9):
        want = brute_force(rows, mc)
        assert as_dict(mining.fp_growth(df, min_count=mc)) == want
        assert as_dict(mining.son(df, num_chunks=3, min_count=mc)) == want
        assert as_dict(mining.apriori(df, min_count=mc, steps=2)) == {k: v for k, v in want.items() if len(k) <= 2}


def test_candidates_and_support(spark):
    df = baskets(spark, WORKED)
    pairs = spark.createDataFrame([([1, 2],), ([1, 4],), ([2, 5],), ([5, 6],)], "itemset array<bigint>")
    triples = {tuple(r["itemset"]) for r in C.extend_candidates(pairs).collect()}
    assert triples == {(1, 2, 4), (1, 2, 5), (2, 5, 6), (1, 2, 5), (1, 4, 2)} - {(1, 4, 2)}
    cands = spark.createDataFrame([([1, 2, 5],), ([5, 2, 1],), ([3, 5],), ([1, 2, 6, 7],)], "itemset array<bigint>")
    assert as_dict(C.count_support(df, cands, min_count=1)) == {(1, 2, 5): 4, (3, 5): 1, (1, 2, 6, 7): 3}
    assert as_dict(C.count_support(df, cands, min_count=3)) == {(1, 2, 5): 4, (1, 2, 6, 7): 3}
    merged = C.merge_candidates(cands, pairs, max_len=3)
    assert {tuple(r["itemset"]) for r in merged.collect()} == {(1, 2, 5), (3, 5), (1, 2), (1, 4), (2, 5), (5, 6)}


def test_frequent_items_rank_and_prune(spark):
    df = baskets(spark, WORKED)
    ranked = C.frequent_items(df, min_count=4)
    assert [(r["item"], r["freq"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [
        (1, 5, 0), (2, 5, 1), (5, 4, 2), (6, 4, 3)]
    pruned = {r["basket_id"]: r["items"] for r in C.prune_baskets(df, ranked).collect()}
    assert pruned[0] == [1, 2, 5] and pruned[3] == [1, 2, 6]


def test_sampling_is_partition_independent(spark):
    df = baskets(spark, WORKED * 20)
    a = {(r["sample_id"], r["basket_id"]) for r in C.sample_baskets(df, p=0.3, n_p=3, seed=42).collect()}
    b = {(r["sample_id"], r["basket_id"])
         for r in C.sample_baskets(df.repartition(7), p=0.3, n_p=3, seed=42).collect()}
    assert a == b and 0 < len(a) < 300


def test_negative_border_is_minimal(spark):
    df = baskets(spark, WORKED * 4)
    border = C.sample_negative_border(df, p=1.0, n_p=1, seed=1, min_support=0.6, relax=1.0)
    rows = {tuple(r["itemset"]): r["sample_freq"] for r in border.collect()}
    freq = brute_force(WORKED * 4, 12)
    for itemset, f in rows.items():
        assert f < 12 and itemset not in freq
        assert all(sub in freq for k in range(1, len(itemset)) for sub in combinations(itemset, k))
    assert (3,) in rows and rows[(3,)] == 4


def test_condensed_forms_and_rules(spark):
    found = mining.fp_growth(baskets(spark, WORKED), min_count=3)
    maximal = as_dict(condense.maximal_itemsets(found))
    assert set(maximal) == {(1, 2, 4), (1, 2, 5, 6), (1, 2, 6, 7)}
    closed = as_dict(condense.closed_itemsets(found))
    assert (1, 2) in closed and (1,) not in closed and (1, 2, 5, 6) in closed
    rules = condense.association_rules(found, 5, min_confidence=1.0)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules.collect()}
    assert ((1,), (2,)) in got and ((4,), (1, 2)) in got
    top = condense.top_k_itemsets(baskets(spark, WORKED), k=3)
    assert [tuple(r["itemset"]) for r in top.orderBy("rank").collect()] == [(1, 2), (1, 2, 5), (1, 2, 6)]


@pytest.mark.parametrize("budget", [0, 40, 400])
def test_rounds_of_several_items_match_brute_force(spark, monkeypatch, budget):
    from basketry.operators import levelwise
    monkeypatch.setattr(levelwise, "ENUMERATE_MAX_ROWS", budget)
    monkeypatch.setattr(levelwise, "ROUND_MAX_ROWS", budget)
    import random
    rng = random.Random(budget)
    rows = [rng.sample(range(9), rng.randint(1, 8)) for _ in range(40)]
    df = baskets(spark, rows)
    want = brute_force(rows, 6)
    assert as_dict(mining.fp_growth(df, min_count=6)) == want
    assert as_dict(mining.fp_growth(df, min_count=6, max_len=3)) == {k: v for k, v in want.items() if len(k) <= 3}
    assert as_dict(mining.apriori(df, min_count=6)) == want
    cands = spark.createDataFrame([(list(k),) for k in want if len(k) >= 2] + [([0, 1, 2, 3, 4, 5],)],
                                  "itemset array<bigint>")
    got = as_dict(C.count_support(df, cands, min_count=6))
    assert got == {k: v for k, v in want.items() if len(k) >= 2}


def test_chunks_that_miss_an_itemset_are_counted_again(spark):
    # Items 1 and 2 go together almost only in the first chunk, and 3 is nowhere else.
    rows = [(k, [1, 2, 3] if k % 4 == 0 and k < 60 else [1, 2] if k == 1 else [1, 4] if k % 2 else [2, 4]) for k in range(100)]
    df = spark.createDataFrame(rows, "basket_id long, items array<long>")
    for least in (3, 15, 16, 40):
        assert as_dict(mining.son(df, num_chunks=4, min_count=least)) == as_dict(mining.fp_growth(df, min_count=least))


def test_short_itemsets_of_long_baskets(spark):
    # Every basket has a stretch of neighbours out of 90 items; some are longer than a row that is counted pair by pair.
    rows = [[(start * 7 + i) % 90 for i in range(12 if start % 3 else 60)] for start in range(60)]
    df = baskets(spark, rows)
    assert as_dict(mining.small_itemsets(df, min_count=15)) == brute_force(rows, 15, 3)


def test_pairs_of_few_items_are_added_up_before_the_shuffle(spark):
    rows = [[i for i in range(12) if (n * 7 + i * i) % 5 < 3] for n in range(400)]
    df = baskets(spark, rows).selectExpr("basket_id % 2 as half", "items", "1L as w").coalesce(1)
    found = count_itemsets(None, Limits(30), group_cols=["half"], max_len=2, weighted=df).collect()
    for half in (0, 1):
        assert {tuple(r["itemset"]): r["freq"] for r in found if r["half"] == half} == brute_force(rows[half::2], 30, 2)
    items = _few_items(spark.createDataFrame([([i], 1) for i in range(12)], "itemset array<long>, freq long"))
    assert _count_pairs(df, items, ["half"]).count() <= 2 * 66


def test_few_items_are_counted_on_bits_in_every_group(spark):
    rng = random.Random(5)
    rows = [(i % 3, [x for x in range(6) if rng.random() < 0.6]) for i in range(400)] + [(1, None), (None, [0, 5])]
    baskets = spark.createDataFrame(rows, "chunk_id int, items array<int>").repartition(5)
    wanted = {(r["chunk_id"], tuple(r["itemset"]), r["freq"]) for r in frequent_patterns(baskets, 30, group="chunk_id").collect()}
    found = few_item_patterns(baskets, 30, group="chunk_id", num_items=6).collect()
    assert len(found) == len(wanted) and {(r["chunk_id"], tuple(r["itemset"]), r["freq"]) for r in found} == wanted
    assert few_item_patterns(baskets, 500, group="chunk_id", num_items=6).isEmpty()
    assert few_item_patterns(baskets, 30, group="chunk_id", num_items=65) is None


def test_son_needs_no_prefix_trees_for_few_items(spark, monkeypatch):
    rng = random.Random(6)
    baskets = spark.createDataFrame([(i, [x for x in "abcdef" if rng.random() < 0.7]) for i in range(300)], "basket_id long, items array<string>")
    wanted = {(tuple(r["itemset"]), r["freq"]) for r in mining.fp_growth(baskets, min_support=0.3).collect()}
    monkeypatch.setattr(C, "frequent_patterns", None)
    found = mining.son(baskets, num_chunks=4, min_support=0.3).collect()
    assert {(tuple(r["itemset"]), r["freq"]) for r in found} == wanted and len(found) == len(wanted)
