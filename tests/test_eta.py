"""Arrival-time labels against a brute-force model, and the held-out error law."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railyard.plans import eta
from railyard.sources.tables import read_table


def brute_labels(folder):
    rows = [r for r in pq.read_table(os.path.join(folder, "vehicle_positions.parquet")).to_pylist()
            if r["train_id"] is not None and r["event_epoch"] is not None]
    by_train = defaultdict(list)
    for r in rows:
        by_train[r["train_id"]].append(r)
    labels = {}
    for rs in by_train.values():
        rs.sort(key=lambda r: (r["event_epoch"], r["batch_ts"], r["seq"]))
        for i, r in enumerate(rs):
            s = r["current_stop_id"]
            if r["current_status"] not in eta.MOVING or not s:
                continue
            for later in rs[i + 1:]:
                other = later["current_stop_id"]
                if other and other != s:
                    break
                if other == s and later["current_status"] == "STOPPED_AT":
                    labels[r["seq"]] = later["event_epoch"] - r["event_epoch"]
                    break
    return labels


def test_labels_match_brute_force(spark, sf001):
    got = {r.seq: r.target_s for r in eta.labelled_reports(read_table(spark, sf001, "vehicle_positions")).collect()}
    assert got == brute_labels(sf001)


def test_held_out_error_beats_group_median(spark, sf01):
    labelled = eta.labelled_reports(read_table(spark, sf01, "vehicle_positions"))
    train, test = eta.split_by_time(labelled)
    pred = eta.predict(test, eta.fit_medians(train))
    base = train.groupBy("route_id", "current_status").agg(F.percentile_approx("target_s", 0.5, 100000).alias("b"))
    overall = train.agg(F.percentile_approx("target_s", 0.5, 100000)).first()[0]
    j = pred.join(base, ["route_id", "current_status"], "left").withColumn("b", F.coalesce("b", F.lit(overall)))
    got = j.agg(F.avg(F.abs(F.col("predicted_s") - F.col("target_s"))).alias("model"),
                F.avg(F.abs(F.col("b") - F.col("target_s"))).alias("baseline")).first()
    assert got["model"] <= got["baseline"]
    out = eta.next_stop_eta_model(spark, sf01)
    assert out.columns == ["seq", "target_s", "predicted_s"]
    assert out.count() == test.count()
