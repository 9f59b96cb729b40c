"""Plans compared with their DuckDB reference SQL on the smallest tables."""

import os

import duckdb
import pytest

from basketry.plans import crash, orders, receipts, reference_sql

TABLES = ("lineitem", "part", "orders", "receipt_lines", "product_catalog", "crash_accident")

CASES = [
    ("brand_itemsets", orders.brand_itemsets, reference_sql.BRAND_ITEMSETS),
    ("order_attribute_itemsets", orders.order_attribute_itemsets, reference_sql.ORDER_ATTRIBUTE_ITEMSETS),
    ("receipt_itemsets", receipts.receipt_itemsets, reference_sql.RECEIPT_ITEMSETS),
    ("department_itemsets", receipts.department_itemsets, reference_sql.DEPARTMENT_ITEMSETS),
    ("small_itemsets", receipts.small_itemsets, reference_sql.SMALL_ITEMSETS),
    ("receipt_baskets", receipts.receipt_baskets, reference_sql.RECEIPT_BASKETS),
    ("item_frequencies", receipts.item_frequencies, reference_sql.ITEM_FREQUENCIES),
    ("frequent_items", receipts.frequent_items, reference_sql.FREQUENT_ITEMS),
    ("basket_length_stats", receipts.basket_length_stats, reference_sql.BASKET_LENGTH_STATS),
    ("crash_release_anomalies", crash.crash_release_anomalies, reference_sql.CRASH_RELEASE_ANOMALIES),
    ("receipt_line_quality", receipts.receipt_line_quality, reference_sql.RECEIPT_LINE_QUALITY),
    ("sample_baskets", receipts.sample_baskets, reference_sql.SAMPLE_BASKETS),
    ("windowed_pair_counts", receipts.windowed_pair_counts, reference_sql.WINDOWED_PAIR_COUNTS),
    ("store_itemsets", receipts.store_itemsets, reference_sql.STORE_ITEMSETS),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _connect(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_reference_sql(spark, data_dir, name, plan, sql, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = plan(spark, tables)
    want = _connect(tables).execute(sql).fetchall()
    assert _rows([tuple(r) for r in got.collect()]) == _rows(want)


def test_brand_itemsets_check_values(spark, data_dir):
    for sf, expected in (("sf0.001", 698), ("sf0.01", 367)):
        assert orders.brand_itemsets(spark, os.path.join(data_dir, sf)).count() == expected
