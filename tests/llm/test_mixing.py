"""Source mixing: routing against a linear search over all plans, and the mix of whole tables."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from railyard.llm import mixing


def _cheapest(sizes, quotas, most):
    """The greatest amount that can be routed, and the least cost at which it can, by trying every plan."""
    best = (0, 0)
    groups = list(sizes)
    for taken in itertools.product(*[range(most * sizes[g] + 1) for g in groups]):
        cost = sum(sum(min(max(0, t - k * sizes[g]), sizes[g]) * (k + 1) for k in range(most)) for t, g in zip(taken, groups))
        # Hall's condition: no set of groups may send more than its sources can take.
        fits = all(sum(taken[i] for i in some) <= sum(quotas[s] for s in set().union(*[groups[i] for i in some]))
                   for n in range(1, len(groups) + 1) for some in itertools.combinations(range(len(groups)), n))
        if fits:
            best = max(best, (sum(taken), -cost))
    return best


def test_route_is_greatest_and_cheapest():
    draw = random.Random(1)
    for _ in range(60):
        every = [("a",), ("b",), ("a", "b"), ("b", None), ("a", "b", None)]
        sizes = {g: draw.randint(0, 3) for g in draw.sample(every, 3)}
        quotas = {s: draw.randint(0, 6) for s in ("a", "b", None)}
        flow = mixing.route(sizes, quotas, 3)
        taken = {g: sum(flow[g].values()) for g in sizes}
        cost = sum(sum(min(max(0, taken[g] - k * sizes[g]), sizes[g]) * (k + 1) for k in range(3)) for g in sizes)
        assert all(sum(flow[g].get(s, 0) for g in sizes) <= quotas[s] for s in quotas)
        assert all(0 <= taken[g] <= 3 * sizes[g] and min(flow[g].values()) >= 0 for g in sizes)
        assert (sum(taken.values()), -cost) == _cheapest(sizes, quotas, 3)


def test_shares_respect_their_caps():
    shares = mixing.capped_shares({"a": 10, "b": 100, None: 0}, {"a": 2, "b": 1, None: 3}, 110, 3)
    assert shares == {"a": 30, "b": 80, None: 0}
    assert mixing.capped_shares({}, {}, 0, 3) == {}


def test_overlapping_sources_meet_their_quotas(spark):
    rows = [(i, ["a"] if i % 3 else ["b", "a", "b"], i % 9, "clash") for i in range(3000)]
    rows += [(5000, None, 7, ""), (5001, [], 7, ""), (5002, ["a"], None, ""), (None, ["c"], 4, ""), (None, ["c"], 4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, taken string")
    wanted = {"a": 5000, "b": 7000, "c": 12}
    mixed = mixing.mix_sources(docs, lambda sizes: wanted).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"].fillna(0)).all()
    assert mixed["taken"].sum() == 12012 and mixed[mixed["doc_id"] >= 5000]["taken"].sum() == 0
    both = mixed[mixed["sources"].map(lambda s: s is not None and "b" in s)]
    assert both["taken"].sum() == 7000  # b has no other documents
    assert (both["taken"] % both["size"].where(both["size"] > 0, 1) != 0).sum() <= 1  # one document is cut
    again = mixing.mix_sources(docs.repartition(7), lambda sizes: wanted).toPandas()
    assert sorted(again["taken"]) == sorted(mixed["taken"])
    assert mixing.mix_sources(docs.where("false"), lambda sizes: {}).count() == 0


def test_report_follows_its_targets(spark, tmp_path):
    draw = random.Random(2)
    texts = [" \t".join(["wörd x"] * draw.randint(0, 30)) for _ in range(900)] + [None, "  ", "\n"]
    rows = [(i, t, draw.choice(["a", "b", "c", "é", None, "hot", "hot", "hot"])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    size = {i: len(re.findall(mixing.WORD, t or "")) for i, t, _ in rows}
    assert {i: r["size"] for i, r in out.items()} == size
    total = {s: sum(size[i] for i, _, x in rows if x == s) for s in {x for *_, x in rows}}
    for i, _, source in rows:
        assert out[i]["source_size"] == total[source] and out[i]["taken"] <= 3 * size[i]
    for source in total:
        mine = [out[i] for i, _, x in rows if x == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 1
    assert abs(sum(r["taken"] for r in out.values()) - sum(size.values())) <= 5
