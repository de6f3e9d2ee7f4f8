"""Delete rules, account linking against a brute-force union-find, and sketch accuracy."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tillroll.operators import deletes
from tillroll.plans import analytics
from tillroll.plans import deletes as delete_jobs
from tillroll.sources.tables import SEVEN, read_tables


def test_cascade_removes_all_versions_and_lines(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "odd")
    con = duck(d)
    cut = "TIMESTAMP '2024-02-01 00:00:00'"
    ids = f"(SELECT order_id FROM order_headers WHERE order_timestamp < {cut})"
    want_parent = con.execute(f"SELECT COUNT(*) FROM order_headers WHERE order_id IN {ids}").fetchone()[0]
    want_child = con.execute(f"SELECT COUNT(*) FROM order_items WHERE order_id IN {ids}").fetchone()[0]
    got = {r.table_name: r.rows_deleted for r in delete_jobs.delete_cascade(spark, d, output_dir=scratch_dir).collect()}
    assert got == {"order_headers": want_parent, "order_items": want_child}
    left = spark.read.parquet(os.path.join(scratch_dir, "order_items"))
    assert left.count() == con.execute("SELECT COUNT(*) FROM order_items").fetchone()[0] - want_child


def test_restrict_blocks_and_changes_nothing(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, d)
    blocked = deletes.delete_restrict(tables, "menu_items", [3, 74]).collect()
    assert [(r.key_value, r.child_table) for r in blocked] == [(3, "order_items")]
    assert blocked[0].child_rows == tables["order_items"].where("item_id = 3").count()
    after, refused = deletes.delete_rows(tables, "menu_items", [3, 74])
    assert refused and all(after[t] is tables[t] for t in SEVEN)


def test_delete_rows_cascades_unsold_items(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, d)
    unsold = tables["menu_items"].join(tables["order_items"], "item_id", "left_anti")
    n_items, n_recipes = unsold.count(), tables["menu_item_ingredients"].join(unsold, "item_id", "left_semi").count()
    out = {r.table_name: (r.rows_after, r.refused) for r in delete_jobs.delete_rows(spark, d, output_dir=scratch_dir).collect()}
    assert out["menu_items"] == (tables["menu_items"].count() - n_items, False)
    assert out["menu_item_ingredients"] == (tables["menu_item_ingredients"].count() - n_recipes, False)
    assert out["order_items"] == (tables["order_items"].count(), False)


def test_set_null_keeps_orders_and_revenue(spark, data_root, scratch_dir):
    from tillroll.operators.reports import average_order_value, revenue_per_store

    d = os.path.join(data_root, "odd")
    tables = read_tables(spark, d)
    victims = [r.customer_id for r in tables["order_headers"].where("customer_id is not null").select("customer_id").distinct().limit(5).collect()]
    after = deletes.delete_set_null(tables, victims + [10**12])
    assert after["order_headers"].count() == tables["order_headers"].count()
    assert after["order_headers"].where(F.col("customer_id").isin(victims)).count() == 0
    assert after["customers"].count() == tables["customers"].count() - len(victims)
    assert revenue_per_store(after["order_headers"], tables["stores"]).collect() == revenue_per_store(
        tables["order_headers"], tables["stores"]).collect()
    assert average_order_value(after["order_headers"]).collect() == average_order_value(tables["order_headers"]).collect()


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of = {}
    for cid, email, phone in rows:
        find(cid)
        for key in (("e", email.lower()) if email is not None else None, ("p", phone) if phone is not None else None):
            if key is None:
                continue
            if key in first_of:
                a, b = find(cid), find(first_of[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_of[key] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_accounts_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duck(d).execute("SELECT customer_id, email, phone_number FROM customers").fetchall()
    want = _union_find_groups(rows)
    got = {r.customer_id: (r.group_id, r.group_size) for r in analytics.duplicate_customer_accounts(spark, d).collect()}
    assert got == want and len(got) > 0


def test_duplicate_accounts_follow_long_chains(spark):
    # Made-up accounts: a chain alternating shared emails and shared phones.
    rows = []
    for i in range(1, 41):
        email = f"user{(i + 1) // 2}@example.com" if i % 2 else f"USER{i // 2}@example.com"
        phone = f"555-{i // 2:04d}"
        rows.append((i, email, phone))
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone_number string")
    from tillroll.operators.linking import duplicate_customer_accounts

    got = {r.customer_id: (r.group_id, r.group_size) for r in duplicate_customer_accounts(df).collect()}
    assert got == _union_find_groups(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_their_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    cur = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn FROM order_headers) WHERE rn = 1)"
    exact = dict(con.execute(f"SELECT store_id, COUNT(DISTINCT customer_id) FROM {cur} WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    est = {r.store_id: r.customers_estimate for r in analytics.approx_distinct_customers_per_store(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(0.05 * v, 2)

    values = sorted(v for (v,) in con.execute(f"SELECT total_amount FROM {cur} WHERE total_amount IS NOT NULL").fetchall())
    n = len(values)
    for r in analytics.approx_order_value_quantiles(spark, d).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions and min(abs(p - r.quantile * n) for p in positions) <= 0.01 * n

    lines = con.execute("SELECT item_id, COUNT(*) FROM (SELECT DISTINCT order_id, line_no, item_id FROM order_items) GROUP BY 1").fetchall()
    total = sum(c for _, c in lines)
    got = {r.item_id: r.lines_estimate for r in analytics.approx_top_items(spark, d).collect()}
    for item, c in lines:
        if c >= 0.05 * total:
            assert abs(got[item] - c) <= 0.01 * total
        if c < 0.04 * total:
            assert item not in got
