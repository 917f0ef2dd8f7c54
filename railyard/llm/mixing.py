"""Mixing sources to target weights by minimum-cost flow, where a document may belong to several sources."""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

Members = tuple[str | None, ...]  # the sources that a group of documents belongs to
WORD = r"[^\x20\x09-\x0D]+"


def capped_shares(sizes: dict, weights: dict, total: float, most: int) -> dict:
    """Share ``total`` by weight, but give none more than ``most`` times its size; the excess is shared again."""
    shares, free, left = {}, set(sizes), total
    while free:
        by_weight = left / sum(weights[s] for s in free)
        full = {s for s in free if by_weight * weights[s] > most * sizes[s]}
        if not full:
            return shares | {s: by_weight * weights[s] for s in free}
        shares |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return shares


def route(sizes: dict[Members, int], quotas: dict, most: int) -> dict[Members, dict]:
    """How much of each group of documents goes to each of its sources, so that quotas are met at least cost.

    A group can be taken up to ``most`` times, and every further pass over it
    costs more than the one before. The cheapest way from a group to a quota
    therefore begins in the earliest pass with room, so the passes are opened
    one after another, and within each the flow is made as great as it can be.
    """
    flow: dict[Members, dict] = {group: dict.fromkeys(group, 0) for group in sizes}
    holders = defaultdict(list)
    for group in sizes:
        for source in group:
            holders[source].append(group)
    left, room = dict(quotas), dict.fromkeys(sizes, 0)

    def push(path: list, amount: int) -> None:
        """Send ``amount`` along group, source, group, ..., source; later groups give up what they sent to the source before."""
        room[path[0]] -= amount
        left[path[-1]] -= amount
        for at in range(0, len(path), 2):
            flow[path[at]][path[at + 1]] += amount
            if at:
                flow[path[at]][path[at - 1]] -= amount

    for _ in range(most):
        for group, size in sizes.items():
            room[group] += size
            for source in group:
                push([group, source], min(room[group], left[source]))
        while True:
            before: dict = {}  # source -> the group it was reached from
            paths = {group: [group] for group in sizes if room[group]}
            todo, ends = deque(paths), []
            while todo:
                group = todo.popleft()
                for source in group:
                    if source in before:
                        continue
                    before[source] = group
                    path = [*paths[group], source]
                    if left[source]:
                        ends.append(path)
                        continue
                    for other in holders[source]:
                        if flow[other][source] and other not in paths:
                            paths[other] = [*path, other]
                            todo.append(other)
            for path in ends:
                given_up = [flow[path[at]][path[at - 1]] for at in range(2, len(path), 2)]
                push(path, min([room[path[0]], left[path[-1]], *given_up]))
            if not ends:
                break
    return flow


def mix_sources(docs: DataFrame, targets: Callable[[dict], dict], most: int = 3, seed: int = 0) -> DataFrame:
    """Choose from ``docs`` (doc_id, sources, size) so that each source contributes its target.

    ``sources`` is an array of names; null is a name as well. ``targets`` gets
    the size of every source and returns how much of each the mix should hold.
    Returns ``docs`` with ``taken``: the amount to take of each document,
    repeats counted, and at most ``most`` times its size.

    Documents are grouped by the set of their sources, and ``route`` decides
    how much of each group is taken. A group is taken whole as often as that
    fits, and for the rest in an order drawn from ``seed`` and doc_id: each
    document once more, until one is cut where the rest ends. Rows with one
    doc_id are treated alike. Rows without sources or size give nothing. The
    driver holds one row per distinct set of sources, never documents; a
    source of any size is searched for the place of its cut in slices.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "taken"]).alias("row")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    size = F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long")
    names = F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))))
    rows = docs.select(row, names.alias("group"), size.alias("size"), draw.alias("draw"))

    groups = {r["group"]: r for r in rows.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("group").collect()}
    members = {group: tuple(json.loads(group)) for group in groups}
    source_sizes: dict = defaultdict(int)
    for group, sources in members.items():
        for source in sources:
            source_sizes[source] += groups[group]["size"]
    quotas = {source: round(amount) for source, amount in targets(dict(source_sizes)).items()}
    flow = route({members[g]: r["size"] for g, r in groups.items()}, quotas, most)
    plan = []
    for group, r in groups.items():
        passes, rest = divmod(sum(flow[members[group]].values()), max(1, r["size"]))
        plan.append((group, passes, rest))
    slices = math.isqrt(max([r["n"] for r in groups.values()], default=0)) + 1
    plan = stored(docs.sparkSession.createDataFrame(plan, "group string, passes long, rest long"), "mixing-plan")

    def cut(parts: DataFrame, key: str) -> DataFrame:
        """For each group, the part in which the running size reaches its rest, and what of the rest is left for it."""
        running = F.expr(f"sum(amount) over (partition by `group` order by {key}) - amount")
        return parts.withColumn("before", running).where(
            (F.col("before") < F.col("rest")) & (F.col("before") + F.col("amount") >= F.col("rest"))).withColumn(
            "rest", F.col("rest") - F.col("before")).drop("before")

    rows = rows.withColumn("slice", F.expr(f"draw div {2**63 // slices + 1}"))
    amount = F.sum("size").alias("amount")
    wanted = plan.where("rest > 0").select("group", "rest")
    slice_cut = stored(cut(rows.groupBy("group", "slice").agg(amount).join(wanted, "group"), "slice"), "mixing-slices")
    draws = rows.join(slice_cut.drop("amount"), ["group", "slice"]).groupBy("group", "rest", "draw").agg(amount)
    last = stored(cut(draws, "draw").select(
        "group", F.col("draw").alias("last"), F.col("rest").alias("part"), "amount"), "mixing-cuts")
    more = F.when(F.col("draw") < F.col("last"), F.col("size")).when(
        F.col("draw") == F.col("last"), F.expr("(2 * size * part + amount) div (2 * amount)")).otherwise(0)
    return rows.join(plan, "group").join(last, "group", "left").select(
        "row.*", (F.col("passes") * F.col("size") + more).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str, most: int = 3) -> DataFrame:
    """How many words a mix of all documents takes of each, with sources weighing 1, 2, 3, 1, ... in order of name.

    The mix is as large as all documents together. Documents without a source
    form one, which comes last; a null text has no words.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = stored(read_table(spark, folder, "documents").select(
        "doc_id", n_words.alias("size"), F.array("source").alias("sources")), "document-sizes")
    by_source: dict = {}

    def targets(sizes: dict) -> dict:
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weights = {source: 1 + at % 3 for at, source in enumerate(order)}
        shares = capped_shares(sizes, weights, sum(sizes.values()), most)
        by_source.update({source: (sizes[source], shares[source]) for source in sizes})
        return shares

    mixed = mix_sources(docs, targets, most).withColumn("source", F.col("sources")[0])
    known = stored(spark.createDataFrame([(s, *v) for s, v in by_source.items()],
                                         "name string, source_size long, target double"), "mixing-targets")
    return mixed.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken")
