"""Physical plans of the report jobs: no Python in the hot path, no cartesian products,
no window without a partition over order data, and pruned Parquet scans."""

import os
import re

import pytest

from tillroll.plans import reports as jobs

JOBS = [
    "revenue_per_store", "top_customers", "most_popular_item", "average_order_value", "busiest_hours",
    "store_daily_sales", "busiest_hours_per_store", "top_items_per_store", "top_customers_per_store",
    "average_order_value_per_store", "revenue_by_city", "customer_order_summary", "lines_per_order_distribution",
    "menu_item_sales", "category_sales", "ingredient_consumption", "items_never_sold", "order_total_audit",
    "orders_without_lines", "customers_without_orders", "price_snapshot_audit", "order_totals",
    "backfill_order_totals", "snapshot_prices", "current_orders", "dedupe_order_lines",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window over order data is partitioned (a per-store or per-item window).
    assert not re.search(r"Window \[[^\]]*\], \[\], \[", plan), plan


def test_current_orders_plans_a_hash_aggregate_not_a_sort(spark, data_root):
    plan = _plan(jobs.current_orders(spark, os.path.join(data_root, "sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan


def test_top_k_per_store_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_items_per_store(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.busiest_hours(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_id" not in scan and "total_amount" not in scan


def test_order_totals_shuffle_the_lines_once(spark, data_root):
    plan = _plan(jobs.order_totals(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_prices_are_found_without_shuffling_lines_by_item(spark, data_root):
    plan = _plan(jobs.snapshot_prices(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
