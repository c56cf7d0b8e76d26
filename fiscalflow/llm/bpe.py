"""Byte-pair encoding with a tokenization automaton, and decoding.

The automaton reads tokens. It accepts exactly those sequences that byte-pair merging would give,
so encoding a word means finding the one accepted path whose labels spell it.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.session import read_table

#: How byte-level vocabularies of this family cut a text into words before merging. White space
#: is listed because ``\\s`` of the regex module also matches the separators U+001C to U+001F.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Each Python worker keeps the tokens of the words it met last: once so many are new, it drops
#: those that have not come up since the last time.
KEPT_WORDS = 50_000
KEPT_ARCS = 100_000
#: Texts that are encoded and decoded at once.
SLICE = 100


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenAutomaton:
    """Deterministic automaton over the tokens of a byte-pair vocabulary.

    Every token has the state that its arcs lead to. At first each state has an arc for each
    byte. Merge (a, b) to c is a gadget that changes three things: c leads to a copy of b's
    state; every state with an arc for a gets one for c; and a's state loses its arc for b, as
    the two would have been merged. An arc lost for b also rules out the tokens that later merges
    build on b. Numbering tokens along those merges, latest first, makes what is lost one range,
    so a state is a short sorted list of closed ranges.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.tokens = tokens
        self.labels = {number: label for label, number in tokens.items()}
        self.special = special
        self.labels |= {number: label.encode() for label, number in special.items()}
        #: Length of the longest token that starts with these (up to three) bytes.
        self.reach: dict[bytes, int] = {}
        for label in tokens:
            self.reach[label[:3]] = max(self.reach.get(label[:3], 0), len(label))
        self.place, built = self._places(merges)
        self.closed: dict[int, list[int]] = {tokens[bytes([b])]: [] for b in range(256) if bytes([b]) in tokens}
        newest = dict(built)
        for left, right in merges:
            a, b, c = tokens[left], tokens[right], tokens[left + right]
            self.closed[c] = self.closed[b].copy()
            self._close(self.closed[a], self.place[b], newest[b])
            newest[a] = self.place[c]
        self.closed = {token: array("i", ranges) for token, ranges in self.closed.items()}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def _places(self, merges: list[tuple[bytes, bytes]]) -> tuple[dict[int, int], dict[int, int]]:
        """Each token's number, and the end of the numbers of what is built on it."""
        children: dict[int, list[int]] = {}
        weight = dict.fromkeys(self.tokens.values(), 1)
        for left, right in reversed(merges):
            a, c = self.tokens[left], self.tokens[left + right]
            children.setdefault(a, []).append(c)
            weight[a] += weight[c]
        made = {self.tokens[left + right] for left, right in merges}
        place, todo = {}, []
        roots = [t for t in self.tokens.values() if t not in made]
        for root, start in zip(roots, accumulate((weight[t] for t in roots), initial=0), strict=False):
            todo.append((root, start))
        while todo:
            token, start = todo.pop()
            place[token] = start
            below = children.get(token, [])
            todo += zip(below, accumulate((weight[t] for t in below), initial=start + 1), strict=False)
        return place, {t: place[t] + weight[t] for t in place}

    @staticmethod
    def _close(ranges: list[int], start: int, end: int) -> None:
        """Add [start, end) to a sorted list of range borders."""
        i, j = bisect_left(ranges, start), bisect_right(ranges, end)
        ranges[i:j] = [start] * (i % 2 == 0) + [end] * (j % 2 == 0)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``."""
        arc = self.arcs.get((state, token))
        if arc is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            arc = self.arcs[state, token] = bisect_right(self.closed[state], self.place[token]) % 2 == 0
        return arc

    def path(self, word: bytes) -> list[int]:
        """The accepted path that spells ``word``.

        Each start of the word has at most one path to it, so a start that leads nowhere is never
        tried again, and the work stays in proportion to the word's length.
        """
        tokens, reach, arcs, size = self.tokens, self.reach, self.arcs, len(word)
        found, ends, dead, start = [], [0], set(), 0
        end = min(size, reach.get(word[:3], 2))
        while start < size:
            while end > start:
                token = tokens.get(word[start:end])
                if token is not None and end not in dead:
                    if not found:
                        break
                    arc = arcs.get((found[-1], token))
                    if arc or (arc is None and self.has_arc(found[-1], token)):
                        break
                end -= 1
            if end > start:
                found.append(token)
                ends.append(end)
                start = end
                end = min(size, start + reach.get(word[start : start + 3], 2))
            elif found:
                dead.add(start)
                found.pop()
                end = ends.pop() - 1
                start = ends[-1]
            else:
                raise ValueError("the vocabulary lacks a byte of this text")
        return found

    def encode(self, text: str) -> list[int]:
        """Token numbers of a text; strings of special tokens become those tokens."""
        known, out = self.known, []
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            for word in WORDS.findall(part):
                path = known.get(word)
                if path is None:
                    if len(known) >= KEPT_WORDS:
                        known, self.older = {}, known
                        self.known = known
                    path = self.older.get(word) or self.path(word.encode())
                    if len(word) < 64:
                        known[word] = path
                out += path
        return out

    def decode(self, numbers: list[int]) -> str:
        """The text that the labels of ``numbers`` spell; malformed UTF-8 becomes U+FFFD."""
        return b"".join(map(self.labels.__getitem__, numbers)).decode(errors="replace")


def load_automaton(path: str) -> TokenAutomaton:
    """Compile the automaton of a byte-level BPE vocabulary file in the tokenizers JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    raw = lambda token: bytes(map(byte_of.__getitem__, token))
    tokens = {raw(token): number for token, number in spec["model"]["vocab"].items() if token not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return TokenAutomaton(tokens, [(raw(left), raw(right)) for left, right in pairs], special)


def load_shared(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """The automaton of a vocabulary file, broadcast; its size depends on the vocabulary alone."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.sparkContext.broadcast(load_automaton(path))


def decode(tokens: Column, shared: Broadcast) -> Column:
    """The text of an array of token numbers."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([None if x is None else shared.value.decode(x) for x in _lists(rows)], pa.string())

    return decoded(tokens)


def _lists(rows: pa.Array) -> Iterator[list[int] | None]:
    """The lists of an array one by one, so that only one is held as Python numbers."""
    return (row.as_py() for row in rows)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` and ``decoded`` for every row of ``docs``; a null text is an empty one.

    ``decoded`` is the text that the token numbers give back.
    """
    shared = load_shared(docs.sparkSession, vocabulary)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                ids, texts = batch.slice(start, SLICE).columns
                tokens = [np.array(automaton.encode(text.as_py() or ""), np.int32) for text in texts]
                decoded = pa.array([automaton.decode(row.tolist()) for row in tokens], pa.string())
                borders = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(borders, np.concatenate(tokens))
                yield pa.RecordBatch.from_arrays([ids, lists, decoded], ["doc_id", "tokens", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(coded, "doc_id long, tokens array<int>, decoded string")


def token_digests(docs: DataFrame) -> DataFrame:
    """Token count and digests of the token numbers and of the decoded text, per row of ``docs``."""
    return encode_documents(docs).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def digest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(read_table(spark, root, "documents"))
