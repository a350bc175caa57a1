"""Sketch-based estimates stay within 5% of the exact answers."""

from __future__ import annotations

import datetime as dt
import math

from tablesync.plans import activity, changelog
from tablesync.schema import CHANGE

from conftest import duck


def _within(est: float, exact: float, tol: float = 0.05) -> bool:
    return abs(est - exact) <= tol * abs(exact) + 1e-9


def test_distinct_customers_per_day(spark, sf_medium):
    exact = dict(duck(sf_medium).execute(
        "SELECT CAST(op_ts AS DATE), count(DISTINCT customer_id) FROM txn_changes GROUP BY 1").fetchall())
    got = {r["day"]: r["customers"] for r in changelog.approx_distinct_customers_per_day(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_changed_ids_per_window(spark, sf_medium):
    exact = dict(duck(sf_medium).execute("""
        WITH w AS (SELECT id, date_trunc('hour', op_ts) AS s FROM txn_changes
                   UNION ALL SELECT id, date_trunc('hour', op_ts) - INTERVAL 1 HOUR FROM txn_changes
                   WHERE op_ts = date_trunc('hour', op_ts))
        SELECT s, count(DISTINCT id) FROM w GROUP BY s""").fetchall())
    got = {r["start_date"]: r["ids"] for r in changelog.approx_changed_ids_per_window(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[s], exact[s]) for s in exact)


def test_capture_lag_quantiles(spark, sf_medium):
    rows = duck(sf_medium).execute("""
        SELECT op, (epoch_us(captured_at) - epoch_us(op_ts)) / 1e6 FROM (SELECT DISTINCT * FROM txn_changes)""").fetchall()
    lags: dict = {}
    for op, lag in rows:
        lags.setdefault(op, []).append(lag)
    got = {r["op"]: r for r in changelog.approx_capture_lag_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(lags)
    for op, values in lags.items():
        values.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert _within(got[op][col], exact), (op, col, got[op][col], exact)


def test_weeks_from_stored_summaries(spark, sf_medium):
    changes = duck(sf_medium).execute("SELECT CAST(op_ts AS DATE), id, (epoch_us(captured_at) - epoch_us(op_ts)) / 1e6 FROM (SELECT DISTINCT * FROM txn_changes)").fetchall()
    found = {r["day"]: r for r in activity.approx_weekly_overlap(spark, sf_medium).collect()}
    days = {day for day, _, _ in changes}
    assert set(found) == {min(days) + dt.timedelta(days=i) for i in range((max(days) - min(days)).days + 1)}
    for day, got in found.items():
        week = lambda end: [c for c in changes if 0 <= (end - c[0]).days < 7]
        now, before = week(day), {i for _, i, _ in week(day - dt.timedelta(days=7))}
        ids, lags = {i for _, i, _ in now}, [lag for *_, lag in now]
        assert _within(got["ids"], len(ids)) and abs(got["ids_in_both"] - len(ids & before)) <= 0.05 * len(ids | before)
        for name, rank in (("p50", 0.5), ("p90", 0.9)):
            assert sum(lag <= got[name] for lag in lags) >= (rank - 0.02) * len(lags) and sum(lag < got[name] for lag in lags) <= (rank + 0.02) * len(lags)


def test_weeks_without_changes(spark):
    moment = dt.datetime(2024, 10, 1, 5)
    change = lambda seq, day: (seq, "I", moment + dt.timedelta(days=day), seq % 3, "A", "DONE", None, None, moment + dt.timedelta(days=day, seconds=seq))
    changes = spark.createDataFrame([change(1, 0), change(2, 0), change(4, 20)], CHANGE)
    found = [tuple(r)[1:] for r in activity.weekly_overlap(activity.hourly_summaries(changes)).orderBy("day").collect()]
    assert found[0] == (2.0, 0.0, 1.0, 2.0) and found[10] == (0.0, 0.0, None, None) and found[20] == (1.0, 0.0, 4.0, 4.0)
    assert activity.weekly_overlap(activity.hourly_summaries(changes.where("seq > 9"))).collect() == []
