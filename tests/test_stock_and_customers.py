"""Stock ledger, customers by period, sign-up forms and item sets against plain versions."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.operators.baskets import frequent_item_sets
from tillroll.operators.signups import match_signup_forms
from tillroll.operators.stock import INGREDIENT_STOCK_LEDGER_SQL, ingredient_stock_ledger
from tillroll.operators.visitors import customers_by_period, daily_sketches, renew_sketches
from tillroll.plans import customers, reports
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import VersionedTable


def test_stock_ledger_equals_sql(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    assert_same(reports.ingredient_stock_ledger(spark, source), source, INGREDIENT_STOCK_LEDGER_SQL)


def test_stock_ledger_replays_row_by_row(spark):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    moves = [(k, start + dt.timedelta(hours=rng.randint(0, 90)), rng.randint(-9, 9)) for k in range(300)]
    lines = [(k, 1, 5, -q) for k, _, q in moves if q < 3]
    headers = [(k, None, 1, t, None, t) for k, t, _ in moves]
    deliveries = [(k, 7, t, Decimal(q)) for k, t, q in moves if q >= 3] + [(900, 7, None, Decimal(5)), (901, 8, start, Decimal(5)), (902, 7, start, None)]
    found = ingredient_stock_ledger(
        spark.createDataFrame([(7, Decimal(4))], "ingredient_id long, stock_quantity decimal(10,2)"),
        spark.createDataFrame(deliveries, "delivery_id long, ingredient_id long, delivered_at timestamp_ntz, quantity decimal(10,2)"),
        spark.createDataFrame([(5, 7, Decimal(1))], "item_id long, ingredient_id long, quantity_required decimal(10,2)"),
        spark.createDataFrame(lines, "order_id long, line_no int, item_id long, quantity int"),
        spark.createDataFrame(headers, "order_id long, customer_id long, store_id long, order_timestamp timestamp_ntz, total_amount decimal(10,2), ingested_at timestamp_ntz"),
    )
    stock, days = 4, {}
    for at, group in itertools.groupby(sorted((t, -q) for _, t, q in moves if q), key=lambda m: m[0]):
        unmet, ran_out = days.get(at.date(), (0, 0, None))[1:]
        for _, taken in group:  # what comes in sorts first
            unmet += max(0, taken - stock)
            stock = max(0, stock - taken)
        days[at.date()] = (stock, unmet, ran_out or (at if stock == 0 else None))
    assert {r.stock_date: (r.closing_stock, r.unmet, r.ran_out_at) for r in found.collect()} == days


def test_customers_by_period(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    exact = defaultdict(set)
    sql = """SELECT store_id, customer_id, year(order_timestamp) * 12 + month(order_timestamp) FROM
             (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_headers)
             WHERE rn = 1 AND store_id IS NOT NULL AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL"""
    for store, customer, month in duck(source).execute(sql).fetchall():
        exact[store, month].add(customer)
    number = lambda d: d.year * 12 + d.month
    off = []
    rows = customers.distinct_customers_by_period(spark, source, output_dir=scratch_dir).collect()
    for r in rows:
        want = len(set().union(*(exact[r.store_id, m] for m in range(number(r.first_month), number(r.last_month) + 1))))
        assert want > 0 and abs(r.customers - want) <= max(5, 0.15 * want)
        off.append(abs(r.customers - want) > max(2, 0.05 * want))
    assert sum(off) <= 0.05 * len(off) and len(rows) > 290 * 40

    # A corrected order moves to another day: only the two days are worked out again.
    held, headers = VersionedTable(spark, scratch_dir), read_table(spark, source, "order_headers")
    order = headers.where("customer_id > 1 AND store_id = 2 AND year(order_timestamp) = 2024").first()
    moved = headers.where(F.col("order_id") == order.order_id).withColumn("order_timestamp", F.lit(dt.datetime(2025, 3, 3))).withColumn(
        "ingested_at", F.lit(dt.datetime(2026, 1, 1)))
    days = spark.createDataFrame([(order.order_timestamp.date(),), (dt.date(2025, 3, 3),)], "day date")
    corrected = headers.unionByName(moved)
    renewed = customers_by_period(renew_sketches(held, corrected, days), "2024-01-01", "2025-12-01")
    whole = customers_by_period(daily_sketches(corrected), "2024-01-01", "2025-12-01")
    assert sorted(renewed.collect()) == sorted(whole.collect())


def slip(a: str, b: str) -> bool:
    if not a or not b:
        return False
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    same = {a[:i] + "?" + a[i + 1 :] for i in range(len(a))} & {b[:i] + "?" + b[i + 1 :] for i in range(len(b))}
    return a == b or b in swaps or bool(same) or b in {a[:i] + a[i + 1 :] for i in range(len(a))} or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def test_signup_forms_equal_a_comparison_of_all_pairs(spark):
    """People, addresses and phone numbers are made up for the test."""
    rng = random.Random(2)
    people = [(i, rng.choice(["Ann", " ÉVA", "Bo"]), rng.choice(["Li ", "Smith", "Smyth"]), rng.choice(["", "a", "ab", f"p{i % 40}@x.org"]), f"555{i % 30:03}") for i in range(150)]
    spoil = lambda v: v if rng.random() < 0.3 else (lambda k: rng.choice([v[:k] + v[k + 1 :], v[:k] + "é" + v[k:], v[:k] + v[k : k + 2][::-1] + v[k + 2 :]]))(rng.randrange(len(v) + 1))
    forms = [(i, spoil(f"{p[1]} {p[2]}".strip()).upper(), rng.choice([None, spoil(p[3])]), spoil(p[4])) for i, p in enumerate(rng.choices(people, k=80))]
    clean = lambda v: (v or "").lower().strip(" ")
    want = set()
    for f, c in itertools.product(forms, people):
        pairs = [(clean(f[1]), f"{clean(c[1])} {clean(c[2])}"), (clean(f[2]), clean(c[3])), (clean(f[3]), clean(c[4]))]
        agreeing = sum(slip(a, b) for a, b in pairs)
        if agreeing >= 2:
            want.add((f[0], c[0], agreeing))
    found = match_signup_forms(
        spark.createDataFrame(forms, "form_id long, full_name string, email string, phone_number string"),
        spark.createDataFrame(people, "customer_id long, first_name string, last_name string, email string, phone_number string")).collect()
    assert len(want) > 100 and {tuple(r) for r in found} == want and len(found) == len(want)


def test_item_sets_equal_a_count_of_all_subsets(spark, data_root):
    baskets = defaultdict(set)
    for order, item in duck(os.path.join(data_root, "sf0.001")).execute("SELECT order_id, item_id FROM order_items").fetchall():
        baskets[order].add(item)
    counts = Counter(s for b in baskets.values() for k in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    want = {(",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= 2}
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "order_items")
    assert {tuple(r) for r in frequent_item_sets(lines).collect()} == want
    assert frequent_item_sets(lines.limit(0)).count() == 0
