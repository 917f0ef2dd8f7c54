"""Every query with reference SQL returns the same rows as DuckDB runs of that SQL."""

from __future__ import annotations

import importlib

import pytest
from compare import compare

from railyard.plans.oracles import ORACLES

MODULES = ("railyard.plans.scoring", "railyard.plans.activity", "railyard.plans.stops", "railyard.plans.trains",
           "railyard.plans.history", "railyard.plans.feeds", "railyard.plans.delivery", "railyard.plans.topic",
           "railyard.plans.network", "railyard.plans.shapes", "railyard.plans.loads", "railyard.plans.service",
           "railyard.plans.forecasts")


def query(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf01, name):
    compare(query(name)(spark, sf01), sf01, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    compare(query(name)(spark, odd), odd, ORACLES[name])
