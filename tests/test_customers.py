"""Retention, baskets, the dashboard extract, account merging, masking, forecasts and orders stored by date."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from tillroll.operators import baskets, customers, forecast, linking, reports
from tillroll.operators.cleaning import current_orders
from tillroll.plans import customers as jobs
from tillroll.plans import deletes
from tillroll.sources.dated_orders import DatedOrders
from tillroll.sources.tables import read_table

CASES = [
    (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (jobs.items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    (jobs.dashboard_extract, baskets.DASHBOARD_EXTRACT_SQL),
    (deletes.delete_recipe_rows, deletes.DELETE_RECIPE_ROWS_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_recipe_rows_go_only_by_their_full_key(spark, data_dir):
    pairs = spark.createDataFrame([(1, 2), (10**6, 1)], "item_id long, ingredient_id long")
    left = deletes.delete_recipe_rows(spark, data_dir, pairs)
    want = read_table(spark, data_dir, "menu_item_ingredients").where("NOT (item_id = 1 AND ingredient_id = 2)")
    assert rows_of(left) == rows_of(want)


def test_merged_accounts_are_gone_and_revenue_stays(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "merged")
    headers, stores = (read_table(spark, data_dir, n) for n in ("order_headers", "stores"))
    after = jobs.merge_customer_accounts(spark, data_dir, out)
    kept, merges = (spark.read.parquet(os.path.join(out, n)) for n in ("customers", "account_merges"))
    assert merges.count() > 0
    assert linking.shared_values(kept).isEmpty()
    assert after.join(merges, "customer_id", "left_semi").isEmpty()
    others = [c for c in headers.columns if c != "customer_id"]
    assert rows_of(after.select(others)) == rows_of(headers.select(others))
    assert rows_of(reports.revenue_per_store(after, stores)) == rows_of(reports.revenue_per_store(headers, stores))


def test_masks_hide_values_and_keep_links(spark, data_dir):
    before = read_table(spark, data_dir, "customers")
    after = jobs.mask_customer_data(spark, data_dir, "made up for the test")
    assert rows_of(after) == rows_of(customers.mask_customers(before, "made up for the test"))
    assert not re.search("[0-9a-f]{32}", after._jdf.queryExecution().toString())
    both = before.alias("b").join(after.alias("a"), "customer_id")
    for column in ("email", "phone_number"):
        assert after.join(before, column, "left_semi").isEmpty()
        fold = F.lower(f"b.{column}") if column == "email" else F.col(f"b.{column}")
        # One mask for each value and one value for each mask, so accounts link as before.
        pairs = both.select(fold.alias("value"), F.col(f"a.{column}").alias("mask"))
        assert len(set(pairs.agg(*(F.count_distinct(*c) for c in (["value"], ["mask"], ["value", "mask"]))).first())) == 1
    assert both.where("b.first_name = a.first_name OR b.last_name = a.last_name").isEmpty()
    assert after.where("length(phone_number) > 20 OR email NOT LIKE '%_@example.com' OR first_name = '' OR last_name = ''").isEmpty()
    other = customers.mask_customers(before, "another made-up secret")
    assert other.join(after, "email", "left_semi").isEmpty()


def test_forecast_beats_a_plain_repeat_and_ignores_the_future(spark, data_root):
    headers = read_table(spark, os.path.join(data_root, "sf0.01"), "order_headers")
    cutoff = "2025-12-01 00:00:00"
    expected = forecast.forecast_store_orders(headers, cutoff).cache()
    error = forecast.forecast_error(headers, expected, cutoff).first()
    assert error.forecast_error <= 0.75 * error.repeat_error
    early = headers.where("ingested_at < timestamp_ntz'2025-12-01'")
    assert rows_of(forecast.forecast_store_orders(early, cutoff)) == rows_of(expected)
    assert expected.count() == 28 * early.select("store_id").dropna().distinct().count()


def test_merge_rewrites_only_touched_dates(spark, data_dir, scratch_dir):
    headers = read_table(spark, data_dir, "order_headers")
    late = F.col("ingested_at") >= F.lit("2025-10-01").cast("timestamp_ntz")
    target = DatedOrders(spark, os.path.join(scratch_dir, "orders"))
    before = target.merge(headers.where(~late)).drop("rewritten")
    old = {r[0]: r[1] for r in before.groupBy("order_date").agg(F.count("*")).collect()}
    merged = target.merge(headers.where(late)).cache()
    assert rows_of(merged.drop("order_date", "rewritten")) == rows_of(current_orders(headers))
    flags = {r[0]: (r[1], r[2]) for r in merged.groupBy("order_date").agg(F.min("rewritten"), F.max("rewritten")).collect()}
    assert all(a == b for a, b in flags.values())
    changed = before.exceptAll(merged.drop("rewritten")).unionByName(merged.drop("rewritten").exceptAll(before))
    assert {d for d, (flag, _) in flags.items() if flag} == {r[0] for r in changed.select("order_date").distinct().collect()} & set(flags)
    assert old and any(not flag for flag, _ in flags.values())
    again = target.merge(headers.where(late))
    assert rows_of(again.drop("rewritten")) == rows_of(merged.drop("rewritten"))
    assert again.where("rewritten").isEmpty()
