"""Scoring rules on hand-made rows with known answers."""

from __future__ import annotations

import time

from helpers import ORIGIN, ZONE_ONE, positions, stops, zones
from railyard.operators.scoring import score_positions

# seq, batch_s, train, lon, lat, event_s, then the expected count, multiplier, score, flag.
GOLDEN = [
    (1, 1000, "A", -73.980, 40.755, 1000, 0, 3, 30, False),
    (2, 1000, "B", -73.981, 40.755, 1000, 1, 3, 180, False),
    (3, 1000, "A", -73.980, 40.755, 1000, 1, 3, 180, False),
    (4, 1000, "C", -73.980, 40.756, 880, 3, 3, 480, True),
    (5, 1000, "D", -73.980, 40.754, 1000, 3, 3, 480, True),
    (6, 1000, "E", -73.992, 40.755, 1000, 0, 1, 10, False),
    (7, 1000, "F", -73.950, 40.700, 399, 0, 1, 10, False),
    (8, 1000, "G", -73.950, 40.700, 400, 0, 1, 10, False),
    (9, 1120, "B", -73.980, 40.755, 1120, 0, 3, 30, False),
]


def golden_inputs(spark):
    rows = [(g[0], g[1], g[2], "R1", g[4], g[3], "STOPPED_AT", None, g[5]) for g in GOLDEN]
    return positions(spark, rows), stops(spark), zones(spark, [ZONE_ONE])


def test_golden_scores(spark):
    scored = score_positions(*golden_inputs(spark)).orderBy("seq").collect()
    got = [(r.seq, r.proximity_count, r.multiplier, r.current_score, r.in_zone) for r in scored]
    assert got == [(g[0], g[6], g[7], g[8], g[9]) for g in GOLDEN]
    assert all(r.potato_status == "SAFE" and r.processed_at == r.batch_ts for r in scored)


def test_stop_fallback_per_axis(spark):
    rows = [
        (1, 0, "A", "R", 0.0, 0.0, "STOPPED_AT", "S1", 0),      # both axes from the stop
        (2, 0, "B", "R", 40.5, 0.0, "STOPPED_AT", "S1", 0),     # only longitude filled
        (3, 0, "C", "R", None, 0.0, "STOPPED_AT", "S1", 0),     # null latitude stays null: dropped
        (4, 0, "D", "R", 0.0, 0.0, "STOPPED_AT", "S9", 0),      # unknown stop: dropped
        (5, 0, "E", "R", 40.1, -73.1, "STOPPED_AT", "S9", 0),   # reported, unknown stop: kept
        (6, 0, "F", "R", 0.0, 0.0, "STOPPED_AT", "S2", 0),      # repeated stop id: two rows
        (7, 0, "G", "R", 0.0, 0.0, "STOPPED_AT", "s1", 0),      # case matters: dropped
    ]
    st = stops(spark, [("S1", "one", 40.7, -73.9, 0, None), ("S2", "two", 40.8, -73.8, 0, None),
                       ("S2", "two again", 40.9, -73.7, 0, None)])
    from railyard.operators.enrich import located_positions
    got = sorted((r.seq, r.final_lat, r.final_lon) for r in located_positions(positions(spark, rows), st).collect())
    assert got == [(1, 40.7, -73.9), (2, 40.5, -73.9), (5, 40.1, -73.1), (6, 40.8, -73.8), (6, 40.9, -73.7)]
