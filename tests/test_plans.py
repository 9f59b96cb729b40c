"""Physical plans: pruning and pushdown reach the scan, and no join pairs every row with every row."""

import os

from basketry.operators import candidates as C
from basketry.plans import receipts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_receipt_scan_is_pruned_and_filtered(spark, data_dir):
    df = receipts.receipt_baskets(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "IsNotNull(product_id)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "unit_price" not in scan and "loyalty_card" not in scan


def test_candidate_count_has_no_nested_loop(spark, monkeypatch):
    from basketry.operators import levelwise
    monkeypatch.setattr(levelwise, "ENUMERATE_MAX_ROWS", 0)
    baskets = spark.createDataFrame([(i, [i % 5, (i + 1) % 5, 7]) for i in range(50)],
                                    "basket_id long, items array<bigint>")
    cands = spark.createDataFrame([([0, 1],), ([1, 2, 7],)], "itemset array<bigint>")
    weighted = levelwise.compress(baskets).persist()
    temps = []
    counting = levelwise._count(weighted, levelwise.Limits(1), [], None, cands, False, temps)
    text = plan_text(counting)
    assert "Join" in text and "NestedLoop" not in text and "Cartesian" not in text
    assert {tuple(r["itemset"]): r["freq"] for r in counting.collect()} == \
        {tuple(r["itemset"]): r["freq"] for r in C.count_support(baskets, cands, min_count=1).collect()}


def test_repeated_lines_are_dealt_before_they_are_counted(spark):
    lines = spark.createDataFrame([(1, 10, 1), (1, 10, 1), (1, 10, 1), (2, 11, 0)], "receipt_id long, product_id long, quantity int") \
        .selectExpr("*", "timestamp'2014-01-01' AS ts", "timestamp'2014-01-01' AS loaded_at")
    found = receipts.line_quality(lines, spark.createDataFrame([(10,)], "product_id long"))
    assert {r["kind"]: (r["lines"], r["receipts"]) for r in found.collect() if r["lines"]} == {"repeat": (2, 1), "void": (1, 1), "unknown_product": (1, 1)}
    assert "RepartitionByExpression" in found._jdf.queryExecution().toString()
