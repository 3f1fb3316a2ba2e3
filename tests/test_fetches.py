"""Revision counting across refetches, checked against a sequential count."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from earnings_panel.plans.fetch_jobs import revisions

SCHEMA = ("url string, source string, fiscal_qidx int, ticker string, metric string, "
          "fetched_at timestamp_ntz, page_id long, value double")


def brute_force(rows):
    by_key = {}
    for url, source, q, ticker, metric, at, pid, value in rows:
        by_key.setdefault((url, source, q), []).append((at, pid, value))
    out = {}
    for key, seq in by_key.items():
        seq.sort()
        values = [v for _, _, v in seq]
        changes = sum(1 for a, b in zip(values, values[1:]) if a != b)
        out[key] = (len(values), values[0], values[-1], changes)
    return out


def test_chunked_count_equals_sequential_count(spark):
    rng = random.Random(7)  # made-up fetch sequences for the test
    rows = []
    pid = 0
    start = dt.datetime(2026, 1, 5)
    for url in ["u1", "u2", "u3"]:
        for _ in range(rng.randint(1, 40)):
            pid += 1
            at = start + dt.timedelta(hours=rng.randint(0, 24 * 6))
            rows.append((url, "Crowd", 8100, "XA", "eps", at, pid, float(rng.choice([1, 1, 2, 3]))))
    # Two fetches at the same instant: page_id breaks the tie.
    rows.append(("u4", "Crowd", 8100, "XB", "eps", start, 1001, 5.0))
    rows.append(("u4", "Crowd", 8100, "XB", "eps", start, 1000, 4.0))
    got = {(r.url, r.source, r.fiscal_qidx): (r.fetches, r.first_value, r.last_value, r.changes)
           for r in revisions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert got[("u4", "Crowd", 8100)] == (2, 4.0, 5.0, 1)
    assert revisions(spark.createDataFrame(rows, SCHEMA)).where(F.col("fetches") >= 2).count() >= 1
