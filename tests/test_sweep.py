"""The monthly as-of churn sweep against a per-date brute force."""

from __future__ import annotations

import datetime as dt
import random

from marketlens import schemas
from marketlens.operators.churn import churn_as_of_sweep


def month_starts(start, end):
    d = start
    while d <= end:
        yield d
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def brute_force(customers, orders, start, end, days):
    person = {c: u for c, u, *_ in customers}
    purchases = {}
    for _, cid, status, ts, *_ in orders:
        if status == "delivered" and ts is not None and person.get(cid) is not None:
            purchases.setdefault(person[cid], []).append(ts)
    out = []
    for d in month_starts(start, end):
        midnight = dt.datetime(d.year, d.month, d.day)
        churned = active = 0
        for times in purchases.values():
            before = [t for t in times if t < midnight]
            if not before:
                continue
            if max(before) < midnight - dt.timedelta(days=days):
                churned += 1
            else:
                active += 1
        out.append((d, churned, active))
    return out


def test_sweep_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2016, 12, 1)
    # Made-up purchases, many of them on or next to month and lookback boundaries.
    edges = [dt.datetime(2017, 3, 1), dt.datetime(2017, 1, 30), dt.datetime(2017, 1, 29, 23, 59, 59),
             dt.datetime(2018, 2, 28, 12), dt.datetime(2017, 12, 31, 23, 59, 59)]
    customers, orders = [], []
    for i in range(400):
        person = None if i % 41 == 0 else f"u{i % 150}"
        customers.append((f"c{i}", person, None, None, None))
        for j in range(rng.randint(0, 3)):
            ts = rng.choice(edges) if rng.random() < 0.2 else base + dt.timedelta(seconds=rng.randint(0, 700 * 86400))
            status = rng.choice(["delivered", "delivered", "shipped", "Delivered"])
            orders.append((f"o{i}-{j}", f"c{i}", status, None if rng.random() < 0.05 else ts, None, None, None, None))
    c = spark.createDataFrame(customers, schemas.CUSTOMERS)
    o = spark.createDataFrame(orders, schemas.ORDERS)
    start, end = dt.date(2017, 1, 1), dt.date(2018, 10, 1)
    for days in (1, 30, 45, 59, 90, 400):
        got = sorted(tuple(r) for r in churn_as_of_sweep(c, o, start, end, days).collect())
        assert got == brute_force(customers, orders, start, end, days)
