"""Profiles, basket text parsing and text sinks."""

import os

import pytest

from basketry.operators import profile, sketches
from basketry.sources import sinks


def baskets(spark, rows, typ="bigint"):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"basket_id long, items array<{typ}>")


WORKED = [[1, 2, 3, 4, 5], [1, 2, 4, 5, 6], [1, 2, 5, 7, 6], [1, 2, 4, 7, 6], [1, 2, 5, 7, 6]]


def test_dataset_profile_of_worked_example(spark):
    row = profile.dataset_profile(baskets(spark, WORKED), "worked").first().asDict()
    assert row["num_baskets"] == 5 and row["avg_basket_length"] == 5.0 and row["median_basket_length"] == 5
    assert row["stddev_basket_length"] == 0.0 and row["num_items"] == 7
    assert row["avg_item_frequency"] == pytest.approx(3.571429, abs=1e-6)
    assert row["median_item_frequency"] == 4
    assert row["stddev_item_frequency"] == pytest.approx(1.397276, abs=1e-6)
    assert row["var_item_frequency"] == pytest.approx(1.952381, abs=1e-6)


def test_median_floor_and_single_value_spread(spark):
    row = profile.basket_length_stats(baskets(spark, [[1], [1, 2]])).first()
    assert row["median_length"] == 1
    one = profile.basket_length_stats(baskets(spark, [[1, 1, 2]])).first()
    assert one["num_baskets"] == 1 and one["stddev_length"] is None and one["avg_length"] == 3.0
    freqs = {r["item"]: r["freq"] for r in profile.item_occurrences(baskets(spark, [[1, 1, 2], [1]])).collect()}
    assert freqs == {1: 3, 2: 1}


def lines(spark, texts):
    # Made-up basket text lines with blanks, tabs, odd tokens and a no-break space.
    return spark.createDataFrame([(i, "f.dat", t) for i, t in enumerate(texts)],
                                 "line_id long, file_name string, line string")


def test_itemset_styles(spark):
    df = spark.createDataFrame([([1, 2], 5), ([3], 4)], "itemset array<bigint>, freq long")
    got = {(tuple(r["itemset"]), r["style"]): r["line"] for r in sinks.itemset_lines(df).collect()}
    assert got[((1, 2), "list")] == "([1, 2], 5)"
    assert got[((3,), "tuple")] == "((3,), 4)"
    assert got[((1, 2), "tuple")] == "((1, 2), 5)"
    assert got[((1, 2), "tabbed")] == "1, 2\t(5)"


def test_dictionary_lines(spark):
    d = spark.createDataFrame([(0, "BODY:car"), (1, "LIGHT:01")], "item_id long, item string")
    assert [r["line"] for r in sinks.dictionary_lines(d).orderBy("line_no").collect()] == [
        "Look-up:", "0\tBODY:car", "1\tLIGHT:01"]
    assert [r["line"] for r in sinks.reverse_dictionary_lines(d).orderBy("line_no").collect()] == [
        "Reverse look-up table:", "BODY:car\t0", "LIGHT:01\t1"]


def test_heavy_items_bounds(spark):
    import random
    rng = random.Random(3)
    values = [1] * 300 + [2] * 120 + [3] * 40 + [rng.randint(10, 5000) for _ in range(2000)]
    rng.shuffle(values)
    occ = spark.createDataFrame([(v,) for v in values], "item long").repartition(5)
    m = len(values)
    got = {r["item"]: r["est_freq"] for r in sketches.heavy_items(occ, phi=0.05, eps=0.01).collect()}
    exact = {v: values.count(v) for v in set(values)}
    assert 1 in got and 2 in got
    for item, est in got.items():
        assert exact[item] - 0.01 * m <= est <= exact[item]
        assert exact[item] >= (0.05 - 0.01) * m


def test_command_line_jobs(spark, scratch):
    from basketry.__main__ import main
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "baskets.txt"), "w") as fh:
        fh.write("1 2 3 4 5\n1 2 4 5 6\n1 2 5 7 6\n\n1 2 4 7 6\n1 2 5 7 6\n")
    main(["fp-growth", src, os.path.join(scratch, "fp"), "0.6"])
    lines = {r["value"] for r in spark.read.text(os.path.join(scratch, "fp")).collect()}
    assert len(lines) == 27 and "([1, 2, 5, 6], 3)" in lines
    main(["son", src, os.path.join(scratch, "son"), "0.6", "3"])
    tabbed = {r["value"] for r in spark.read.text(os.path.join(scratch, "son")).collect()}
    assert "1, 2\t(5)" in tabbed and len(tabbed) == 27
    main(["item-frequencies", src, os.path.join(scratch, "freq")])
    freq = [r["value"] for r in spark.read.text(os.path.join(scratch, "freq")).collect()]
    assert freq[:2] == ["1,5", "2,5"]
