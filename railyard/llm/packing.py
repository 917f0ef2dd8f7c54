"""Best-fit packing: documents as token pieces in as few fixed-length sequences as possible."""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

END_ID = b"\0\0\0\0"  # token 0 ends each document
PIECES_PER_TASK = 100_000
WORDS_CACHED = 500_000
# What a tokenizer must do to texts for ``WordEncoder`` to take them word by word.
BY_WORD = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None,
}


class _Known(dict):
    """Results of ``find`` by word. Those seen first stay: they are the frequent ones."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        if len(self) < WORDS_CACHED:
            self[word] = ids
        return ids


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, with the ids of seen words kept.

    A tokenizer with the rules ``BY_WORD`` never joins characters across a
    space or line break, so a text's ids are the ids of its words one after
    another. It ignores case and gives a full stop or comma after a letter its
    own token, so such forms of an ASCII word share one entry of ``stems``.
    Case counts in special tokens, which all begin with ``<``. Any other
    tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        rules = json.loads(tokenizer_json)
        self.by_word = all(rules.get(part) == rule for part, rule in BY_WORD.items()) and all(
            token["content"][0] == "<" and " " not in token["content"] and "\n" not in token["content"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"]) for token in rules["added_tokens"])
        self.words = _Known(self._word)
        self.stems = _Known(self._stem)

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        stem = word.lower() if word.isascii() and "<" not in word else word
        # In lower case a letter may end in a mark that is none, and joins what follows.
        if stem[-1] in ".," and stem[-2:-1].lower()[-1:].isalpha():
            return self.stems[stem[:-1]] + self.stems[stem[-1]]
        return self.stems[stem]

    def _stem(self, stem: str) -> bytes:
        if stem.isascii() and stem.isalpha():  # lower-case letters need no normalising or splitting
            ids = [token.id for token in self.model.tokenize(stem)]
            return struct.pack(f"<{len(ids)}I", *ids)
        return self._ids(stem)

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each document with id 0, and cut only those over ``max_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids``. A null or empty text is its end
    token. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = WordEncoder(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].fillna("")):
                ids = encoder.encode(text) + END_ID
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([memoryview(part).cast("I").tolist()] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return docs.select("doc_id", "text").mapInPandas(cut, schema + ", ids array<int>" * with_ids)


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, bin_id: int) -> None:
        self.bins[remaining].append(bin_id)
        self._change(remaining, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (remaining, bin) of the fullest bin that still holds ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what is larger lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._change(remaining, -1)
        return remaining, self.bins[remaining].pop()

    def _change(self, remaining: int, by: int) -> None:
        node = remaining + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each of ``lengths``, which must fall, by best fit."""
    open_bins, out, used = OpenBins(capacity), [], 0
    for length in lengths:
        remaining, bin_id = open_bins.take_tightest(length) or (capacity, used)
        used += bin_id == used
        out.append((bin_id, capacity - remaining))
        if remaining > length:
            open_bins.add(remaining - length, bin_id)
    return out


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Place ``pieces`` (doc_id, piece, length and more) into sequences by best-fit decreasing.

    Returns all columns with ``sequence_id`` and ``offset`` (gapless from 0).
    Pieces are dealt at random to groups of about ``PIECES_PER_TASK``, each
    packed by one task; a group leaves a few sequences part empty, which is
    all that separates the result from packing everything at once.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_TASK))
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        places = best_fit(group["length"].tolist(), max_tokens)
        group["sequence_id"] = [(key[0] << 32) + b for b, _ in places]
        group["offset"] = [at for _, at in places]
        return group[schema.names]

    return pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group")).applyInPandas(
        place, schema)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """The token ids of each packed sequence: ``sequence_id``, ``ids``."""
    ids = token_pieces(docs, tokenizer_file, max_tokens, with_ids=True).select("doc_id", "piece", "ids")
    parts = packed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text); the tokenizer defaults to the 49k word BPE in TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, tokenizer_file, max_tokens), "packing"), max_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
