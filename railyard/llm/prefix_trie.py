"""Prefix trie of conversations: a perfect-hash table of nodes whose counts add up in flat arrays."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

WIDTH = 16  # bytes that name a node
ROOT = bytes(WIDTH)
NODE = ("node binary, parent binary, top boolean, depth int, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long")
NO_ID = 2**63 - 1  # stands for a missing conv_id while the smallest is sought


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (role, text), from rows by turn (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role and text. A null role or text is empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_paths(conversations: DataFrame) -> DataFrame:
    """The trie nodes that each of ``conversations`` (conv_id, turns) passes, one row per conversation.

    ``path`` strings together the names of its nodes from the root on, 16 bytes
    each: a digest of all turns up to there. ``sizes`` holds the code points of
    each node's last text. Only digests of turns leave the JVM.
    """
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.unhex(F.sha2(F.concat_ws(
        ":", F.length(text(t, "role")).cast("string"), text(t, "role"), text(t, "text")), 256))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))

    @F.pandas_udf("binary")
    def chain(digests: pd.Series) -> pd.Series:
        paths = []
        for turn_digests in digests:
            nodes = [ROOT]
            for turn in turn_digests:
                nodes.append(hashlib.blake2b(nodes[-1] + turn, digest_size=WIDTH).digest())
            paths.append(b"".join(nodes))
        return pd.Series(paths, dtype=object)

    return conversations.select(
        "conv_id", chain(F.transform(turns, digest)).alias("path"),
        F.concat(F.array(F.lit(0)), F.transform(turns, lambda t: F.length(text(t, "text")))).alias("sizes"))


def node_at(path: Column, depth: Column | int) -> Column:
    """The name of the node at ``depth`` of a path."""
    return F.substring(path, F.lit(depth) * WIDTH + 1, F.lit(WIDTH))


class SlotTable:
    """A minimal perfect hash: ``n`` distinct digests get the slots 0 to n - 1.

    On each level, digests that are alone at their place get the next slots;
    the others go on to the next level. Each slot keeps its digest, so looking
    up an unknown one is noticed.
    """

    def __init__(self, digests: np.ndarray):
        self.digests, self.levels = np.empty_like(digests), []
        left, used = digests, 0
        while len(left):
            place = self._place(left, 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slot)
            placed = slot[place] >= 0
            self.digests[slot[place[placed]]] = left[placed]
            used += placed.sum()
            left = left[~placed]

    def _place(self, digests: np.ndarray, size: int) -> np.ndarray:
        """Another place on every level, since each has its own size and multiplier."""
        spread = np.uint64((2 * len(self.levels) + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (digests[:, 0] + spread) * (digests[:, 1] | np.uint64(1))
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 if it has none."""
        found, levels, self.levels = np.full(len(digests), -1), self.levels, []
        for slot in levels:
            todo = np.flatnonzero(found < 0)
            found[todo] = slot[self._place(digests[todo], len(slot))]
            self.levels.append(slot)
        known = (found >= 0) & (self.digests[found] == digests).all(axis=1) if len(self.digests) else found >= 0
        return np.where(known, found, -1)


def _digests(names: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(names), np.uint64).reshape(-1, 2)


def subtree_sums(seen: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per node from rows that each add something to a node.

    ``seen`` has the node and its parent as digests, depth, size, conv_id and
    n_convs, and the n_children, n_leaves and saved_tokens that parts of the
    trie kept elsewhere add to the node. ``top`` marks nodes whose parent is not among them.
    """
    table = SlotTable(np.unique(seen["node"], axis=0))
    n, slot = len(table.digests), table.slots(seen["node"])
    out = {name: np.zeros(n, np.int64) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    for name, total in out.items():
        np.add.at(total, slot, seen[name])
    depth, size, conv, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, NO_ID), np.full(n, -1)
    np.maximum.at(depth, slot, seen["depth"])
    np.maximum.at(size, slot, seen["size"])
    np.minimum.at(conv, slot, seen["conv_id"])
    above = np.empty_like(table.digests)
    above[slot] = seen["parent"]
    parent[:] = table.slots(above)
    parent[depth == 0] = -1  # the root names itself
    inner = parent >= 0
    out["n_children"] += np.bincount(parent[inner], minlength=n)
    out["n_leaves"] += out["n_children"] == 0
    out["saved_tokens"] += (out["n_convs"] - 1) * size
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inner[level]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(out[name], parent[level], out[name][level])
    names = lambda digests: [d.tobytes() for d in digests]
    return pd.DataFrame({
        "node": names(table.digests), "parent": names(above), "top": ~inner, "depth": depth, "conv_id": conv,
        "parent_conv_id": np.where(inner, conv[parent], NO_ID), **out})


def _narrow_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one partition's subtrees, from paths (conv_id, depth, parent, path, sizes)."""
    filled = [batch for batch in batches if len(batch)]
    if not filled:
        return
    rows = pd.concat(filled)
    length = rows["path"].str.len().to_numpy(np.int64) // WIDTH
    nodes = _digests(rows["path"].tolist())
    first = np.cumsum(length) - length
    parents = np.roll(nodes, 1, axis=0)
    parents[first] = _digests(rows["parent"].tolist())
    at = np.arange(len(nodes)) - np.repeat(first, length)
    none = np.zeros(len(nodes), np.int64)
    yield subtree_sums({
        "node": nodes, "parent": parents, "depth": np.repeat(rows["depth"].to_numpy(np.int64), length) + at,
        "size": np.concatenate(rows["sizes"].to_list()).astype(np.int64),
        "conv_id": np.repeat(rows["conv_id"].to_numpy(np.int64), length), "n_convs": none + 1,
        "n_children": none, "n_leaves": none, "saved_tokens": none})


def _wide_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    sums = {name: rows[name].to_numpy(np.int64) for name in rows.columns[2:]}
    return subtree_sums({"node": _digests(rows["node"].tolist()), "parent": _digests(rows["parent"].tolist()), **sums})


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie of all conversations, from their ``paths`` (see ``prefix_paths``), one row per node.

    Returns ``node`` and ``parent`` (names; the root is its own parent),
    ``depth``, ``conv_id`` (the smallest that passes the node),
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and
    over the node's whole subtree ``n_leaves`` and ``saved_tokens``: the code
    points that need no second reading because conversations share them.
    Conversations without turns count at the root, those without conv_id count
    but name no node, and repeated rows count again. No rows give no nodes.

    Nodes that more than the square root of all rows pass are *wide*; there are
    at most about that many, and they are counted by grouping. Below them the
    trie falls apart into subtrees small enough to be dealt whole to
    partitions, however many conversations begin alike. A partition's nodes
    get slots of a perfect hash, and sums run up through the slots of parents,
    deepest nodes first. The wide nodes are summed up last, in one small task.
    """
    paths = paths.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), "path", "sizes")
    limit = math.isqrt(paths.agg(F.sum(F.size("sizes"))).first()[0] or 0)
    passed = paths.select("conv_id", "path", F.posexplode("sizes").alias("depth", "size"))
    wide = passed.select("conv_id", "depth", "size", node_at(F.col("path"), F.col("depth")).alias("node"), node_at(
        F.col("path"), F.greatest(F.col("depth") - 1, F.lit(0))).alias("parent")).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    wide = stored(wide.where((F.col("n_convs") > limit) | (F.col("depth") == 0)), "wide-nodes")
    known = paths.sparkSession.sparkContext.broadcast({bytes(r["node"]) for r in wide.select("node").collect()})

    @F.pandas_udf("int")
    def n_wide(path: pd.Series) -> pd.Series:
        found = []
        for nodes in path:
            depth = 1
            while nodes[depth * WIDTH:(depth + 1) * WIDTH] in known.value:
                depth += 1
            found.append(depth)
        return pd.Series(found, dtype="int32")

    below = paths.withColumn("depth", n_wide("path")).where(F.size("sizes") > F.col("depth")).select(
        "conv_id", "depth", node_at(F.col("path"), F.col("depth") - 1).alias("parent"),
        F.substring("path", F.col("depth") * WIDTH + 1, F.length("path")).alias("path"),
        F.slice("sizes", F.col("depth") + 1, F.size("sizes")).alias("sizes"))
    narrow = stored(below.repartition(node_at(F.col("path"), 0)).mapInPandas(_narrow_nodes, NODE), "narrow-nodes")

    added = narrow.where("top").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    sums = wide.join(added.withColumnRenamed("parent", "node"), "node", "left").fillna(0).select(
        "node", "parent", "depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    names = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_id"))
    nodes = narrow.join(names, "parent", "left").withColumn(
        "parent_conv_id", F.when(F.col("top"), F.col("top_id")).otherwise(F.col("parent_conv_id"))).drop("top_id")
    known_id = lambda name: F.nullif(F.col(name), F.lit(NO_ID)).alias(name)
    return sums.groupBy().applyInPandas(_wide_nodes, NODE).unionByName(nodes).select(
        "node", "parent", "depth", known_id("conv_id"), known_id("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens")
