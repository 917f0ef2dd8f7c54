"""Reports without coordinates get a place from the best source there is."""

from __future__ import annotations

import helpers
import pytest

from railyard.plans.recovery import position_recovery
from railyard.sources.tables import read_table


def test_each_source(spark, tmp_path):
    # Made-up reports: (seq, batch, train, route, lat, lon, status, stop, event).
    def row(seq, lat, lon, stop, at, train="T", status="IN_TRANSIT_TO"):
        return (seq, seq, train, "A", lat, lon, status, stop, at)

    rows = [
        row(1, 40.7, -73.9, "S1N", 0), row(2, 0.0, -73.9, "S1N", 0), row(3, 0.0, 0.0, " s1n", 0),
        row(4, 40.8, -73.8, "S2N", 100, "U", "STOPPED_AT"), row(5, 0.0, 0.0, "S2N", 900, "U"),
        row(6, 41.0, -73.0, "", 300), row(7, None, 0.0, "", 75), row(8, 0.0, 0.0, None, 301), row(9, 0.0, 0.0, "", 0),
        row(10, 0.0, 0.0, "nowhere", 75, None), row(11, 0.0, 0.0, "", None), row(12, 42.0, -72.0, "", 700),
        row(13, 0.0, 0.0, "", 500), row(14, None, 0.0, "S1N", 5000),
    ]
    helpers.positions(spark, rows).write.parquet(str(tmp_path / "vehicle_positions.parquet"))
    stop = ("S1N", "One", 40.5, -73.5, 0, None)
    helpers.stops(spark, [stop, stop, ("S1N", "One again", 40.4, -73.6, 0, None), ("S2N", "Two", 0.0, None, 0, None),
                          ("", "Nameless", 1.0, 1.0, 0, None)]).write.parquet(str(tmp_path / "stops.parquet"))
    got = {r.seq: (r.source, r.latitude and round(r.latitude, 9), r.longitude and round(r.longitude, 9))
           for r in position_recovery(spark, str(tmp_path)).collect()}
    lost = ("lost", None, None)
    assert got == {
        1: ("located", 40.7, -73.9), 2: ("located", 40.4, -73.9), 3: ("stop", 40.4, -73.6),
        4: ("located", 40.8, -73.8), 5: ("learned", 40.8, -73.8), 6: ("located", 41.0, -73.0),
        7: ("between", 40.775, -73.675), 8: lost, 9: ("between", 40.7, -73.9), 10: lost, 11: lost,
        12: ("located", 42.0, -72.0), 13: lost, 14: ("stop", 40.4, -73.6)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_report_once(spark, folder, request):
    path = request.getfixturevalue(folder)
    reports = read_table(spark, path, "vehicle_positions")
    found = {r.seq: r for r in position_recovery(spark, path).collect()}
    rows = reports.select("seq", "latitude", "longitude").collect()
    assert len(found) == len(rows)
    for r in rows:
        if r.latitude and r.longitude:
            assert found[r.seq][1:] == (r.latitude, r.longitude, "located")
