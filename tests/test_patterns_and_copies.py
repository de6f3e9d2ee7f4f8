"""Invented orders, changes of rhythm and differences between copies."""

import functools
import os

import numpy as np

from tests.oracle import assert_same
from tillroll.operators.copies import CUSTOMERS_COPY_DIFFERENCES_SQL
from tillroll.operators.rhythm import best_periods
from tillroll.plans import customers, reports


def test_copy_differences_equal_sql_and_are_gone_after_a_run(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    assert_same(customers.sync_customers_copy(spark, source, scratch_dir), source, CUSTOMERS_COPY_DIFFERENCES_SQL)
    assert customers.sync_customers_copy(spark, source, scratch_dir).count() == 0


def test_best_periods_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(3)
    for n in (9, 14, 23):
        counts = np.concatenate([rng.poisson(5, n // 2), rng.poisson(40, n - n // 2)]).astype(float)
        price = 8 * np.log(n) * counts.mean()

        def cost(a, b):
            return price + sum(((x := counts[a:b][k::7]) - x.mean()) @ (x - x.mean()) for k in range(min(7, b - a)))

        @functools.cache
        def search(end):
            if not end:
                return 0.0, []
            options = [(search(a)[0] + cost(a, end), a) for a in range(end - 3) if a == 0 or a >= 4]
            least = min(c for c, _ in options)
            total, a = next((c, a) for c, a in options if c <= least + 1e-6)
            return total, search(a)[1] + [a]

        assert best_periods(counts, 4) == search(n)[1]


def test_planted_change_is_found_and_all_days_are_covered(spark, data_root):
    rng = np.random.default_rng(4)
    counts = np.concatenate([rng.poisson(20, 300), rng.poisson(35, 428)]).astype(float)
    starts = best_periods(counts, 28)
    assert len(starts) == 2 and abs(starts[1] - 300) <= 3
    source = os.path.join(data_root, "sf0.01")
    found = reports.store_rhythm_changes(spark, source).orderBy("store_id", "from_date").collect()
    by_store = {}
    for r in found:
        by_store.setdefault(r.store_id, []).append((r.from_date.toordinal(), r.to_date.toordinal()))
    assert all(sum(b - a + 1 for a, b in periods) == 728 for periods in by_store.values())
    assert all(x[1] + 1 == y[0] for periods in by_store.values() for x, y in zip(periods, periods[1:]))
