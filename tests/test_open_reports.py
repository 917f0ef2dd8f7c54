"""Transfer connections and stop clusters against brute-force models."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import helpers
import pyarrow.parquet as pq
from railyard.plans.stops import CLUSTER_CELL, stop_position_clustering


def test_clusters_brute_force(spark, sf01):
    by_stop = defaultdict(lambda: defaultdict(list))
    for r in pq.read_table(os.path.join(sf01, "vehicle_positions.parquet")).to_pylist():
        if r["current_status"] == "STOPPED_AT" and r["current_stop_id"] and r["latitude"] and r["longitude"]:
            cell = (math.floor(r["longitude"] / CLUSTER_CELL), math.floor(r["latitude"] / CLUSTER_CELL))
            by_stop[r["current_stop_id"]][cell].append(r["latitude"])
    expected = []
    for stop, cells in by_stop.items():
        left = set(cells)
        while left:
            todo, members = [left.pop()], []
            while todo:
                x, y = todo.pop()
                members += cells[(x, y)]
                near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
                left -= near
                todo += near
            expected.append((stop, len(members), sum(members) / len(members)))
    rows = stop_position_clustering(spark, sf01).collect()
    got = sorted((r.stop_id, r.cluster_reports, r.inferred_lat) for r in rows)
    expected.sort()
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert all(abs(g[2] - e[2]) < 1e-9 for g, e in zip(got, expected))


def test_second_platform_is_a_second_cluster(spark, tmp_path):
    # Made-up reports at two platforms of one stop, 400 m apart.
    rows = [(i, i, "T", "A", 40.75 if i < 3 else 40.754, -73.98, "STOPPED_AT", "S1N", i) for i in range(5)]
    helpers.positions(spark, rows).write.parquet(str(tmp_path / "vehicle_positions.parquet"))
    helpers.stops(spark, [("S1N", "One", 40.754, -73.98, 0, None)]).write.parquet(str(tmp_path / "stops.parquet"))
    got = stop_position_clustering(spark, str(tmp_path)).orderBy("cluster_rank").collect()
    assert [(r.cluster_rank, r.cluster_reports, r.reports, r.suggestion) for r in got] == [(1, 3, 5, "ok"), (2, 2, 5, "ok")]
