"""Streaming jobs: files processed once, restarts neither lose nor repeat input."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from basketry.operators import mining
from basketry.plans import receipts
from basketry.streaming import itemsets, jobs

LINE_SCHEMA = "line_id long, file_name string, line string"
RECEIPT_SCHEMA = ("receipt_id long, line_no int, store_id int, product_id long, quantity int, "
                  "unit_price double, ts timestamp, loaded_at timestamp, channel string, loyalty_card string")


def add_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def receipt(rid, no, pid, qty=1, late=False):
    ts = dt.datetime(2014, 3, 1, 10, 0) + dt.timedelta(minutes=no)
    loaded = ts + (dt.timedelta(days=3) if late else dt.timedelta(minutes=5))
    return (rid, no, 1, pid, qty, 1.0, ts, loaded, "store", None)


def test_receipt_streams_drop_copies_and_late_lines(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    schema = spark.createDataFrame([], RECEIPT_SCHEMA).schema
    add_file(spark, src, "a", [receipt(1, 1, 10), receipt(1, 2, 11), receipt(2, 1, 10)], RECEIPT_SCHEMA)
    # The second file re-sends a line of receipt 1 and adds a late line and a return.
    add_file(spark, src, "b", [receipt(1, 2, 11), receipt(1, 3, 12, late=True), receipt(2, 2, 11, qty=-1),
                               receipt(3, 1, None)], RECEIPT_SCHEMA)
    pattern = os.path.join(src, "*")
    jobs.await_all(jobs.item_frequency_stream(spark, pattern, schema, out, os.path.join(ck, "f")))
    jobs.await_all(jobs.item_frequency_stream(spark, pattern, schema, out, os.path.join(ck, "f")))
    kept = [name for _, _, names in os.walk(os.path.join(ck, "f", "state")) for name in names]
    assert kept and not any(name.endswith(".delta") for name in kept)  # on disk, not in the memory of executors
    freqs = {r["product_id"]: (r["lines"], r["receipts"]) for r in jobs.item_frequencies_from(spark, out).collect()}
    assert freqs == {10: (2, 2), 11: (1, 1), 12: (1, 1)}
    jobs.await_all(jobs.receipt_basket_stream(spark, pattern, schema, out, os.path.join(ck, "b")))
    baskets = {r["basket_id"]: r["items"] for r in jobs.baskets_from(spark, out).collect()}
    assert baskets == {1: [10, 11], 2: [10]}
    assert jobs.late_lines_from(spark, out).where(F.col("line_no") == 3).count() == 1


def test_itemsets_follow_new_files_and_restarts(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    rng = random.Random(1)
    rows = []
    # Made-up basket text. Item 9 and its pairs only become frequent with the second file; the third is too small to matter.
    for day, (n, often) in enumerate([(150, [1, 2, 3]), (200, [2, 3, 9]), (10, [1])]):
        own = [sorted({x for x in often if rng.random() < 0.8} | set(rng.choices(range(20, 60), k=2))) for _ in range(n)]
        rows += own
        with open(os.path.join(src, f"day{day}.dat"), "w", newline="") as file:
            file.write("".join(" ".join(map(str, items)) + "\r\n" for items in own) + "\n 7b 1\n")
        for _ in range(2):  # the second start finds nothing new
            jobs.await_all(itemsets.itemset_stream(spark, src, out, ck, min_support=0.05))
        every = spark.createDataFrame([(k, r) for k, r in enumerate(rows)], "basket_id long, items array<long>")
        want = {tuple(r["itemset"]): r["freq"] for r in mining.fp_growth(every, min_support=0.05).collect()}
        assert {tuple(r["itemset"]): r["freq"] for r in itemsets.itemsets_from(spark, out, min_support=0.05).collect()} == want
    bad = jobs.read_table_dir(spark, os.path.join(out, "quarantine")).collect()
    assert sorted((r["file_name"], r["reason"], r["bad_token"] or "") for r in bad) \
        == sorted((f"day{k}.dat", *why) for k in range(3) for why in (("blank", ""), ("bad_token", "7b")))


def test_counted_itemsets_stay_in_few_partitions(spark):
    rows = [[1, 2, 3]] * 6 + [[1, 2], [2, 4], [3, 4]]
    baskets = spark.createDataFrame([(r,) for r in rows], "items array<long>").repartition(4)
    counted = itemsets.with_border(itemsets._item_counts(baskets), baskets, 5)
    assert {tuple(r["itemset"]): r["freq"] for r in counted.collect()} \
        == {(1,): 7, (2,): 8, (3,): 7, (4,): 2, (1, 2): 7, (1, 3): 6, (2, 3): 6, (1, 2, 3): 6}
    assert counted.rdd.getNumPartitions() == 1  # each further one is a task for every later step


def test_newest_baskets_are_sorted_in_bounded_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "UPDATES_PER_TASK", 10)
    for version in (0, 1):
        (spark.range(100 - 50 * version).selectExpr("id AS basket_id", f"array(id, {version + 1000}L) AS items", f"{version} AS version")
         .write.parquet(os.path.join(scratch, "updates", f"batch_id={version}")))
    found = jobs.baskets_from(spark, scratch)
    assert found.rdd.getNumPartitions() == 15
    assert {r["basket_id"]: r["items"] for r in found.collect()} == {i: [i, 1001 if i < 50 else 1000] for i in range(100)}
