"""Benchmark decontamination: Wu-Manber search for word windows of test texts in documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

WINDOW_WORDS = 10
BENCHMARK_BYTES = 16_000_000  # of test texts searched for at once; their tables take about 25 times as much
SPREAD = 0x9E3779B1  # spreads word numbers over the slots of a table
# Words are runs of ASCII digits, letters and any non-ASCII bytes; only A-Z is lower-cased.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber search for the windows of one length in a list of numbered words.

    ``words`` are the numbers of all test words and ``starts`` the places in it
    where windows begin. A table says for every pair of words how far a window
    ending there could still be shifted; pairs that end a window lead to a
    bucket of windows with the same last words, which are compared directly.
    All tables are flat arrays, and pairs that share a slot only shift less.
    """

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray):
        self.length, self.block, self.suffix = length, min(2, length), min(4, length)
        self.mask = (1 << max(12, int(4 * len(starts)).bit_length())) - 1
        shift = np.full(self.mask + 1, min(255, length - self.block + 1), np.uint8)
        for end in range(self.block, length + 1):  # later blocks leave smaller shifts
            shift[self._slots(words, starts + end, self.block)] = min(255, length - end)
        self.shift = shift.tobytes()
        # Equal windows are kept once, with all their places.
        whole = np.zeros(len(starts), np.uint64)
        for i in range(length):
            whole = (whole ^ words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            whole ^= whole >> np.uint64(29)
        slots = self._slots(words, starts + length, self.suffix) >> 2  # fewer buckets than shifts
        order = np.lexsort((whole, slots))
        starts, slots, whole = starts[order], slots[order], whole[order]
        new = np.append(True, (whole[1:] != whole[:-1]) | (slots[1:] != slots[:-1]))
        before = starts[np.flatnonzero(new)[np.cumsum(new) - 1]]
        for i in range(length):  # different windows may have one hash
            new |= words[starts + i] != words[before + i]
        first = np.flatnonzero(new)
        self.words, self.starts = words.tobytes(), starts.astype(np.int32)
        self.first = memoryview(np.append(first, len(starts)))
        self.buckets = memoryview(np.searchsorted(slots[first], np.arange((self.mask >> 2) + 2)).astype(np.int32))

    def _slots(self, words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        slot = np.zeros(len(ends), np.int64)
        for i in range(size, 0, -1):
            slot = (slot * SPREAD + words[ends - i]) & 0xFFFFFFFF
        return (slot ^ slot >> 15) & self.mask

    def find(self, words: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """(start, places in the test words) of every occurrence, from left to right."""
        length, block, mask, shift = self.length, self.block, self.mask, self.shift
        data, end, n = np.array(words, np.int32).tobytes(), length, len(words)
        while end <= n:
            slot = words[end - 1] if block == 1 else words[end - 2] * SPREAD + words[end - 1] & 0xFFFFFFFF
            step = shift[(slot ^ slot >> 15) & mask]
            if step:
                end += step
                continue
            slot = 0
            for word in words[end - self.suffix:end]:
                slot = slot * SPREAD + word & 0xFFFFFFFF
            slot = ((slot ^ slot >> 15) & mask) >> 2
            for at in range(self.buckets[slot], self.buckets[slot + 1]):
                place = 4 * int(self.starts[self.first[at]])
                if self.words[place:place + 4 * length] == data[4 * (end - length):4 * end]:
                    yield end - length, self.starts[self.first[at]:self.first[at + 1]]
                    break
            end += 1


class TestTexts:
    """Test texts (item id, text) and the searches for their windows, which each process builds once."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS):
        self.items, self.window = items, window

    @cached_property
    def searches(self) -> list[WindowSearch]:
        """One search per window length: ``window``, and the lengths of items that are shorter."""
        self.numbers: dict[bytes, int] = {}
        numbered = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
                    for _, text in self.items]
        sizes = np.array([len(words) for words in numbered], np.int64)
        self.begins = np.cumsum(sizes) - sizes
        words, lengths = np.concatenate([np.empty(0, np.int32), *numbered]), np.minimum(sizes, self.window)
        searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            spans = [np.arange(b, b + size - length + 1) for b, size in zip(
                self.begins[lengths == length], sizes[lengths == length])]
            searches.append(WindowSearch(length, words, np.concatenate(spans)))
        self.ids_at: dict[int, set] = {}
        return searches

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str | None]]:
        """The number of words of ``text``, the runs of words inside windows, and the items found."""
        searches, hits, found = self.searches, [], set()
        words = [self.numbers.get(word, 0) for word in words_of(text)]
        for search in searches:
            for start, places in search.find(words):
                hits.append((start, start + search.length))
                key = search.length, int(places[0])
                if key not in self.ids_at:
                    items = np.unique(np.searchsorted(self.begins, places, side="right") - 1)
                    self.ids_at[key] = {self.items[i][0] for i in items.tolist()}
                found |= self.ids_at[key]
        return len(words), joined(hits), sorted(found, key=str)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the word windows of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. Returns per row of ``docs`` ``doc_id``, ``n_words``, ``hits`` (runs
    of words inside occurrences, as start and end) and ``items`` (ids, as text,
    of the items found; a null for those without one). Null and empty texts
    have no words and are never found. Other columns are ignored.

    Test texts are searched for in blocks of ``BENCHMARK_BYTES``, so their
    number has no bound; each block reads the documents once.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    doc_id, found = docs.schema["doc_id"].dataType.simpleString(), None
    blocks = _blocks(benchmark)
    if blocks > 1:  # ids may repeat or be null, so the blocks' results meet by row
        rows = stored(rows, "documents")
    for block in range(blocks):
        texts = _test_texts(benchmark, window, block, blocks)

        def search(batches: Iterator[pd.DataFrame], texts=texts) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(row, doc, *texts.value.find(text)) for row, doc, text in zip(
                    batch["row"], batch["doc_id"], batch["text"])]
                yield pd.DataFrame(rows, columns=["row", "doc_id", "n_words", "hits", "items"])

        part = rows.mapInPandas(search, f"row long, doc_id {doc_id}, n_words long, "
                                        "hits array<struct<start:long,end:long>>, items array<string>")
        if blocks == 1:
            return part.drop("row")
        part = stored(part, "found-windows")
        texts.destroy()  # only one block's tables are held at a time
        found = part if found is None else found.unionByName(part)
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("row")


def _blocks(benchmark: DataFrame) -> int:
    """How many parts the test texts are searched for in."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // BENCHMARK_BYTES))


def _test_texts(benchmark: DataFrame, window: int, block: int, blocks: int) -> Broadcast:
    """One part of the test texts, for all tasks."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
    return benchmark.sparkSession.sparkContext.broadcast(TestTexts([tuple(row) for row in some], window))


def joined(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def words_hit(hits: Column) -> Column:
    """The number of words in at least one of the sorted runs ``hits``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, start, lambda s, h: F.struct(
        F.greatest(s["end"], h["end"]).alias("end"),
        (s["n"] + F.greatest(h["end"] - F.greatest(s["end"], h["start"]), F.lit(0))).alias("n")), lambda s: s["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in whose text a window of ``benchmark`` occurs."""
    blocks = _blocks(benchmark)
    for block in range(blocks):
        texts = _test_texts(benchmark, WINDOW_WORDS, block, blocks)

        def clean(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not texts.value.find(text.as_py())[1] for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
        if blocks > 1:
            docs = stored(docs, "clean-documents")
            texts.destroy()
    return docs


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in windows of the benchmark, and of which items."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = words_hit(F.col("hits"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
