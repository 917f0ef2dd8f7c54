"""Approximate reports stay within their stated error of exact Python answers."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from railyard.plans import activity, stops


@pytest.fixture(scope="module")
def rows(sf01):
    return pq.read_table(os.path.join(sf01, "vehicle_positions.parquet")).to_pylist()


def utc_seconds(ts):
    return ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()


def test_distinct_trains_within_error(spark, sf01, rows):
    groups = defaultdict(set)
    counts = Counter()
    for r in rows:
        if r["event_epoch"] is None:
            continue
        key = (r["route_id"], r["event_epoch"] // 3600 * 3600)
        counts[key] += 1
        if r["train_id"] is not None:
            groups[key].add(r["train_id"])
    got = {(r.route_id, int(utc_seconds(r.hour_start))): r for r in activity.approx_distinct_trains(spark, sf01).collect()}
    assert set(got) == set(counts)
    for key, n in counts.items():
        exact = len(groups[key])
        est = got[key].approx_trains
        assert got[key].rows == n
        assert (est == exact) if exact < 10 else abs(est - exact) <= 0.05 * exact


def test_lag_percentiles_within_rank_error(spark, sf01, rows):
    lags = defaultdict(list)
    for r in rows:
        if r["event_epoch"] is not None:
            lags[r["route_id"]].append(utc_seconds(r["batch_ts"]) - r["event_epoch"])
    got = {r.route_id: r for r in activity.arrival_lag_percentiles(spark, sf01).collect()}
    for route, values in lags.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo - 1e-6 <= getattr(got[route], col) <= hi + 1e-6


def test_heavy_stops_bounds(spark, sf01, rows):
    c = Counter(r["current_stop_id"] for r in rows if r["current_stop_id"] is not None)
    total = sum(c.values())
    got = {r.current_stop_id: r.est_rows for r in activity.approx_heavy_stops(spark, sf01).collect()}
    for stop, n in c.items():
        if n >= 0.01 * total:
            assert stop in got
        if n < 0.009 * total:
            assert stop not in got
        if stop in got:
            assert abs(got[stop] - n) <= 0.001 * total


def test_unknown_stops_with_normalised_match(spark, sf01, rows):
    known = {s["stop_id"] for s in pq.read_table(os.path.join(sf01, "stops.parquet")).to_pylist()}

    def norm(s):
        return unicodedata.normalize("NFKC", s).strip().upper()

    known_norm = {norm(s) for s in known}
    agg = defaultdict(lambda: [0, set(), 0])
    for r in rows:
        sid = r["current_stop_id"]
        if sid in known:
            continue
        a = agg[sid]
        a[0] += 1
        if r["train_id"] is not None:
            a[1].add(r["train_id"])
        a[2] += r["latitude"] == 0.0 or r["longitude"] == 0.0
    expected = {k: (v[0], len(v[1]), v[2], k is not None and norm(k) in known_norm) for k, v in agg.items()}
    got = {r.current_stop_id: (r.rows, r.trains, r.zero_coordinate_rows, r.near_match)
           for r in stops.unknown_stop_report(spark, sf01).collect()}
    assert got == expected
