"""Alerts for orders without a total, on arrivals made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from tillroll.streaming.unpriced import PRICING_NOTICES, stream_unpriced_orders

HEADERS = ("order_id bigint, customer_id bigint, store_id bigint, order_timestamp timestamp_ntz, "
           "total_amount decimal(10,2), ingested_at timestamp_ntz")
START = dt.datetime(2025, 1, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def expected(headers, notices):
    """The alerts, by going through every order one by one."""
    last = max([h[2] for h in headers] + [n[1] for n in notices])
    alerts = set()
    for order in {h[0] for h in headers}:
        versions = sorted((h for h in headers if h[0] == order), key=lambda h: h[2])
        first, due = versions[0], versions[0][2] + 24
        priced = any(h[3] for h in versions if h[2] <= due) or any(n[1] <= due for n in notices if n[0] == order)
        if not first[3] and not priced and due < last:
            alerts.add((order, first[1], at(first[2]), at(due)))
    return alerts


def test_alerts_do_not_depend_on_when_runs_take_place(spark, scratch_dir):
    rng = random.Random(5)
    headers = [(o, rng.choice([1, 2, None]), rng.randrange(100), rng.choice([None, 0, 0, 9])) for o in range(60)]
    headers += [(o, 3, t + rng.choice([5, 24, 25, 50]), rng.choice([None, 0, 7])) for o, _, t, _ in headers[::3]]
    headers += headers[::7]
    notices = [(o, t + rng.choice([-3, 2, 24, 25, 60])) for o, _, t, _ in headers[:60:4]] + [(999, 30), (999, 30)]
    want = expected(headers, notices)
    assert len(want) > 5
    for name, runs in (("once", [500]), ("often", [40, 41, 90, 500])):
        root, since = f"{scratch_dir}/{name}", -100
        for until in runs:
            rows = [(o, None, s, None, None if p is None else Decimal(p), at(t)) for o, s, t, p in headers if since <= t < until]
            spark.createDataFrame(rows, HEADERS).write.mode("append").parquet(f"{root}/headers")
            spark.createDataFrame([(o, at(t)) for o, t in notices if since <= t < until], PRICING_NOTICES).write.mode("append").parquet(f"{root}/notices")
            found = stream_unpriced_orders(spark, f"{root}/headers", f"{root}/notices", f"{root}/state", f"{root}/checkpoint")
            since = until
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(want) and set(rows) == want, name
        again = stream_unpriced_orders(spark, f"{root}/headers", f"{root}/notices", f"{root}/state", f"{root}/checkpoint")
        assert again.count() == len(want)
