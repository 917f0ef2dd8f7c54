"""Messages with repairable faults become positions; all others stay out."""

from __future__ import annotations

import json

import helpers

from railyard.plans.topic import message_repair, scored_messages

SCHEMA = "msg_offset long, topic_partition int, received_at timestamp, value binary"


def event(**changes):
    # A made-up vehicle report; a field set to ... is left out.
    fields = {"train_id": "T", "route_id": "A", "latitude": 40.75, "longitude": -73.98, "current_status": "STOPPED_AT",
              "current_stop_id": "S1N", "timestamp": helpers.ORIGIN} | changes
    return {k: v for k, v in fields.items() if v is not ...}


def test_repairs(spark, tmp_path):
    t = helpers.ORIGIN
    place = (40.75, -73.98, t)
    cases = [
        (event(), None),                                        # the stream stores it
        ([event()], place),
        ([event(), event()], None),
        ([], None),
        ([[event()]], None),
        (event(latitude=" 40.75 ", longitude="-7.398e1"), place),
        (event(latitude="40,75"), None),
        (event(latitude="+40.75"), None),
        (event(latitude=True), None),
        (event(timestamp=str(t)), place),
        (event(timestamp=t + 0.75), place),
        (event(timestamp=f"{t}.999"), place),
        (event(timestamp=...), None),
        (event(latitude=..., longitude=None), (40.5, -73.5, t)),  # from the stop
        (event(latitude=..., current_stop_id="S1N"), (40.5, -73.98, t)),
        (event(latitude=..., current_stop_id="unknown"), None),
        (event(train_id=7, latitude="40.75"), None),
        (event(latitude=0.0), None),                            # the stream fills it from the stop
        (event(latitude="40.75", train_id="x" * 101), None),
    ]
    values = [json.dumps(value).encode() for value, _ in cases] + [b'{"train_id": "T", ', b"null", b"[" + json.dumps(
        event()).encode()]
    rows = [(i, 0, None, value) for i, value in enumerate(values)]
    spark.createDataFrame([*rows, *rows[:6]], SCHEMA).selectExpr(
        "msg_offset", "topic_partition", "timestamp_seconds(1772400060) AS received_at", "value").write.parquet(
        str(tmp_path / "feed_messages.parquet"))
    helpers.stops(spark, [("S1N", "One", 40.5, -73.5, 0, None)]).write.parquet(str(tmp_path / "stops.parquet"))
    helpers.zones(spark, [helpers.ZONE_ONE]).write.parquet(str(tmp_path / "zones.parquet"))
    got = message_repair(spark, str(tmp_path)).selectExpr("*", "unix_seconds(event_timestamp) AS at").collect()
    expected = {i: found for i, (_, found) in enumerate(cases) if found}
    assert sorted((r.msg_offset, (r.lat, r.lon, r["at"])) for r in got) == sorted(expected.items())
    stored = {r.msg_offset for r in scored_messages(spark, str(tmp_path)).collect()}
    assert stored == {0, 17}


def test_no_message_is_both_stored_and_repaired(spark, sf001):
    key = ["topic_partition", "msg_offset"]
    repaired = message_repair(spark, sf001).select(*key).distinct()
    assert repaired.count() > 0
    assert repaired.join(scored_messages(spark, sf001), key, "left_semi").count() == 0
