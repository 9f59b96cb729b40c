"""Reference SQL (DuckDB) stating what some plans return, over the tables as views.

The mining statements count level by level with plain joins: a basket's
frequent ``k``-itemsets are extended by each later frequent item of the same
basket, counted, and kept at the threshold. They share no code with the Spark
engine, which is the point of having them.
"""

from __future__ import annotations

MAX_LEVELS = 12


def levelwise_sql(basket_items: str, support: float, levels: int = MAX_LEVELS) -> str:
    """Frequent itemsets of ``basket_items`` (a query giving ``basket_id, item``)."""
    ctes = [
        f"bi AS (SELECT DISTINCT basket_id, item FROM ({basket_items}) v WHERE item IS NOT NULL)",
        f"mc AS (SELECT greatest(1, ceil(count(DISTINCT basket_id) * CAST({support!r} AS DOUBLE)))::BIGINT AS m "
        f"FROM bi)",
        "o1 AS (SELECT basket_id, [item] AS itemset, item AS last FROM bi WHERE item IN "
        "(SELECT item FROM bi GROUP BY item HAVING count(*) >= (SELECT m FROM mc)))",
        "f1 AS (SELECT itemset, count(*)::BIGINT AS freq FROM o1 GROUP BY itemset)",
    ]
    for k in range(2, levels + 1):
        ctes.append(f"c{k} AS (SELECT o.basket_id, list_append(o.itemset, b.last) AS itemset, b.last AS last "
                    f"FROM o{k - 1} o JOIN o1 b ON b.basket_id = o.basket_id AND b.last > o.last)")
        ctes.append(f"f{k} AS (SELECT itemset, count(*)::BIGINT AS freq FROM c{k} GROUP BY itemset "
                    f"HAVING count(*) >= (SELECT m FROM mc))")
        ctes.append(f"o{k} AS (SELECT * FROM c{k} WHERE itemset IN (SELECT itemset FROM f{k}))")
    union = " UNION ALL ".join(f"SELECT itemset, freq FROM f{k}" for k in range(1, levels + 1))
    return "WITH " + ",\n".join(ctes) + "\n" + union


BRAND_BASKET_ITEMS = (
    "SELECT l_orderkey AS basket_id, p_brand AS item FROM lineitem JOIN part ON l_partkey = p_partkey"
)

ORDER_ATTRIBUTE_ITEMS = (
    "SELECT o_orderkey AS basket_id, 'o_orderstatus:' || o_orderstatus AS item FROM orders "
    "UNION ALL SELECT o_orderkey, 'o_orderpriority:' || o_orderpriority FROM orders "
    "UNION ALL SELECT l_orderkey, 'l_returnflag:' || l_returnflag FROM lineitem "
    "UNION ALL SELECT l_orderkey, 'l_linestatus:' || l_linestatus FROM lineitem"
)

RECEIPT_ITEMS = (
    "SELECT receipt_id AS basket_id, product_id AS item FROM receipt_lines "
    "WHERE product_id IS NOT NULL AND quantity > 0"
)

DEPARTMENT_ITEMS = (
    "SELECT r.receipt_id AS basket_id, c.department AS item FROM receipt_lines r "
    "JOIN product_catalog c ON r.product_id = c.product_id WHERE r.quantity > 0"
)

BRAND_ITEMSETS = levelwise_sql(BRAND_BASKET_ITEMS, 0.005)
ORDER_ATTRIBUTE_ITEMSETS = levelwise_sql(ORDER_ATTRIBUTE_ITEMS, 0.1)
RECEIPT_ITEMSETS = levelwise_sql(RECEIPT_ITEMS, 0.01)
DEPARTMENT_ITEMSETS = levelwise_sql(DEPARTMENT_ITEMS, 0.1)
SMALL_ITEMSETS = f"SELECT * FROM ({levelwise_sql(RECEIPT_ITEMS, 0.01, 3)}) t"

RECEIPT_BASKETS = (
    "SELECT basket_id, list_sort(list(DISTINCT item)) AS items "
    f"FROM ({RECEIPT_ITEMS}) v GROUP BY basket_id"
)

ITEM_FREQUENCIES = (
    "SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) AS rank FROM ("
    "SELECT item, count(DISTINCT basket_id)::BIGINT AS freq "
    f"FROM ({RECEIPT_ITEMS}) v GROUP BY item) t"
)

FREQUENT_ITEMS = (
    "WITH f AS (SELECT item, count(DISTINCT basket_id)::BIGINT AS freq "
    f"FROM ({RECEIPT_ITEMS}) v GROUP BY item), "
    f"mc AS (SELECT greatest(1, ceil(count(DISTINCT basket_id) * CAST(0.01 AS DOUBLE)))::BIGINT AS m "
    f"FROM ({RECEIPT_ITEMS}) v) "
    "SELECT item, freq, (row_number() OVER (ORDER BY freq DESC, item) - 1)::BIGINT AS rank "
    "FROM f WHERE freq >= (SELECT m FROM mc)"
)

BASKET_LENGTH_STATS = (
    "WITH l AS (SELECT basket_id, count(DISTINCT item) AS length "
    f"FROM ({RECEIPT_ITEMS}) v GROUP BY basket_id) "
    "SELECT count(*)::BIGINT AS num_baskets, avg(length)::DOUBLE AS avg_length, "
    "floor(quantile_cont(length, 0.5))::BIGINT AS median_length, "
    "stddev_samp(length)::DOUBLE AS stddev_length, var_samp(length)::DOUBLE AS var_length FROM l"
)

CRASH_RELEASE_ANOMALIES = (
    "WITH c AS (SELECT case_num, list_sort(list(DISTINCT release_year)) AS releases "
    "FROM crash_accident GROUP BY case_num) "
    "SELECT case_num, (case_num // 1000000000000)::INTEGER AS crash_year, releases::INTEGER[] AS releases, "
    "CASE WHEN releases[1] > case_num // 1000000000000 THEN 'late' ELSE 'reissued' END AS kind "
    "FROM c WHERE len(releases) > 1 OR releases[1] <> case_num // 1000000000000"
)

RECEIPT_LINE_QUALITY = """
WITH tagged AS (
  SELECT r.*, c.product_id IS NOT NULL AS known
  FROM receipt_lines r LEFT JOIN (SELECT DISTINCT product_id FROM product_catalog) c USING (product_id)
), kinds AS (
  SELECT 'null_product' AS kind, receipt_id, 1 AS n FROM tagged WHERE product_id IS NULL
  UNION ALL SELECT 'unknown_product', receipt_id, 1 FROM tagged WHERE product_id IS NOT NULL AND NOT known
  UNION ALL SELECT 'return', receipt_id, 1 FROM tagged WHERE quantity < 0
  UNION ALL SELECT 'void', receipt_id, 1 FROM tagged WHERE quantity = 0
  UNION ALL SELECT 'late', receipt_id, 1 FROM tagged WHERE loaded_at > ts + INTERVAL 24 HOUR
  UNION ALL SELECT 'repeat', receipt_id, count(*) - 1 FROM receipt_lines
    GROUP BY receipt_id, line_no, store_id, product_id, quantity, unit_price, ts, loaded_at, channel,
             loyalty_card
    HAVING count(*) > 1
), names(kind) AS (
  VALUES ('null_product'), ('unknown_product'), ('return'), ('void'), ('repeat'), ('late')
)
SELECT names.kind, coalesce(sum(n), 0)::BIGINT AS lines, count(DISTINCT receipt_id)::BIGINT AS receipts
FROM names LEFT JOIN kinds USING (kind) GROUP BY names.kind
"""

SAMPLE_BASKETS = (
    "WITH b AS (" + RECEIPT_BASKETS + "), "
    "s AS (SELECT unnest(range(3))::INTEGER AS sample_id, basket_id, items FROM b) "
    "SELECT sample_id, basket_id, items FROM s "
    "WHERE ('0x' || substr(md5('42:' || sample_id || ':' || basket_id), 1, 8))::BIGINT "
    "< floor(0.2 * 4294967296)"
)

WINDOWED_PAIR_COUNTS = (
    "WITH starts AS (SELECT receipt_id AS basket_id, date_trunc('week', min(ts))::DATE AS week_start "
    "FROM receipt_lines GROUP BY receipt_id), "
    f"bi AS (SELECT DISTINCT v.basket_id, s.week_start, v.item FROM ({RECEIPT_ITEMS}) v JOIN starts s USING (basket_id)), "
    "n AS (SELECT week_start, count(DISTINCT basket_id) AS n FROM bi GROUP BY week_start), "
    "pairs AS (SELECT a.week_start, [a.item, b.item] AS itemset, count(*)::BIGINT AS freq FROM bi a "
    "JOIN bi b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY a.week_start, a.item, b.item) "
    "SELECT p.week_start, p.itemset, p.freq FROM pairs p JOIN n USING (week_start) "
    "WHERE p.freq >= greatest(1, ceil(n.n * CAST(0.02 AS DOUBLE)))"
)

STORE_ITEMSETS = (
    "WITH stores AS (SELECT receipt_id AS basket_id, min(store_id) AS store_id FROM receipt_lines "
    "GROUP BY receipt_id), "
    f"bi AS (SELECT DISTINCT v.basket_id, s.store_id, v.item FROM ({RECEIPT_ITEMS}) v JOIN stores s USING (basket_id)), "
    "n AS (SELECT store_id, count(DISTINCT basket_id) AS n FROM bi GROUP BY store_id HAVING count(DISTINCT basket_id) >= 20), "
    "sets AS (SELECT store_id, [item] AS itemset, count(*)::BIGINT AS freq FROM bi GROUP BY store_id, item "
    "UNION ALL SELECT a.store_id, [a.item, b.item], count(*)::BIGINT FROM bi a "
    "JOIN bi b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY a.store_id, a.item, b.item) "
    "SELECT s.store_id, s.itemset, s.freq, s.freq / n.n AS support FROM sets s JOIN n USING (store_id) "
    "WHERE s.freq >= greatest(1, ceil(n.n * CAST(0.05 AS DOUBLE)))"
)
