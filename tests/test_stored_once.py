"""Scored positions are shuffled and stored no more often than their tables need."""

from __future__ import annotations
from railyard.plans.scoring import position_archive


def test_archived_rows_are_not_dealt_out_again(spark, sf001, monkeypatch):
    frame, hints = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *keys: hints.append(name) or hint(df, name, *keys))
    assert not position_archive(spark, sf001).isEmpty()
    assert hints == ["rebalance"]
