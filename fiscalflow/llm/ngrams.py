"""Language-model scores by an interpolated modified Kneser-Ney model of any order from 2 on.

Spark first counts words and numbers them, frequent ones low, then counts n-grams as rows of word
numbers, which take little room in a shuffle. The counts become sorted arrays of hashes in files of
the shared folder, a few files for each range of hashes, and the workers that score texts map those
files into memory, so a worker holds only the pages it reads. The shared folder therefore has to be
mounted on the workers (a ``file:`` location).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.sampling import remainder
from fiscalflow.llm.text import lower_ascii, words
from fiscalflow.session import fresh_dir, read_table

#: Words that the model looks at together: the scored one and those before it.
ORDER = 3
#: Hashes that stand for the start and the end of a text, and the number of the start. Unknown words have number 0.
START, END, START_NUMBER = np.uint64(1 << 32), np.uint64(2 << 32), np.uint64(1)
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Tokens that a worker holds before it hands on their counts, and that it scores at once.
FLUSH_TOKENS, SCORE_TOKENS = 2_000_000, 500_000
#: Packed n-grams of a shard, or for the n-grams of a length their sum, number, and how many have a count of 1 to 4.
BLOCK = pa.schema([("shard", pa.int32()), ("grams", pa.binary()), ("length", pa.int32()), ("sums", pa.list_(pa.int64()))])
BLOCK_DDL = "shard int, grams binary, length int, sums array<long>"
SMOOTHING = 0.1


def hashed_words(text: Column) -> Column:
    """64-bit hash of each word of a text, A to Z lower-cased."""
    return F.transform(words(lower_ascii(text)), lambda word: F.xxhash64(word))


def _with_ends(rows: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' hashes in one array, each text after ``order - 1`` STARTs and before END, and where each begins."""
    lengths = np.diff(rows.offsets.to_numpy())
    ends = np.cumsum(lengths + order)
    begins = ends - lengths - order
    flat = np.zeros(int((lengths + order).sum()), np.uint64)
    inner = np.ones(len(flat), bool)
    for n in range(order - 1):
        flat[begins + n], inner[begins + n] = START, False
    flat[ends - 1], inner[ends - 1] = END, False
    flat[inner] = rows.flatten().to_numpy().view(np.uint64)
    return flat, begins


def _grams(numbers: np.ndarray, order: int) -> np.ndarray:
    """A column for each token: the numbers of the ``order - 1`` words before it, and its own."""
    padded = np.r_[np.full(order - 1, START_NUMBER), numbers]
    return np.stack([padded[i : i + len(numbers)] for i in range(order)])


def _hash(rows: np.ndarray) -> np.ndarray:
    """64-bit hash of each column."""
    found = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        found = found ^ row
        for factor in FACTORS:
            found = (found + factor) * factor
            found ^= found >> np.uint64(32)
    return found


def _keys(context: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """Hash of each n-gram, whose leading bits are those of its context's hash."""
    rest = np.uint64(64 - bits)
    return (context >> rest << rest) | (_hash(np.stack([context, word])) >> np.uint64(bits))


def _places(rows: np.ndarray, bits: int) -> np.ndarray:
    """Sort keys that begin with the shard and keep n-grams with the same last word but one together."""
    rest = np.uint64(64 - bits)
    if len(rows) == 1:
        return rows[0] << rest | rows[0] >> np.uint64(bits)
    near = rows[-2] << np.uint64(40) >> np.uint64(bits)
    return (_hash(rows[:-1]) >> rest << rest) | near | _hash(rows) >> np.uint64(24 + bits)


def _blocks(rows: np.ndarray, counts: np.ndarray, places: np.ndarray, bits: int) -> list[dict]:
    """Sort n-grams by ``places``, add up equal neighbours and cut them by the leading bits."""
    if not len(counts):
        return []
    order = np.argsort(places)
    rows, places = rows[:, order], places[order]
    first = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)])
    rows, counts = rows[:, first], np.add.reduceat(counts[order].astype(np.uint64), first)
    ends = np.searchsorted(places[first] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return [{"shard": s, "grams": _pack(rows[:, a:b], counts[a:b])} for s, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a]


def _pack(rows: np.ndarray, counts: np.ndarray) -> bytes:
    """N-grams and counts, bytes of equal weight together; the ordered row as differences."""
    table = np.ascontiguousarray(np.vstack([rows, counts]))
    near = max(0, len(rows) - 2)
    table[near] = np.diff(table[near], prepend=np.uint64(0))
    return zstandard.compress(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1).tobytes(), 3)


def _unpack(data: bytes, length: int) -> np.ndarray:
    """``length`` rows of numbers and one of counts."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(length + 1, 8, -1)
    table = planes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    near = max(0, length - 2)
    table[near] = np.cumsum(table[near], dtype=np.uint64)
    return table


def _merged(blocks: list[dict], length: int, keys: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Different n-grams of all blocks by ascending key, their counts and their keys."""
    parts = [_unpack(block["grams"], length) for block in blocks if block["grams"] is not None]
    table = np.concatenate([np.zeros((length + 1, 0), np.uint64), *parts], 1)
    found = keys(table[:-1])
    order = np.argsort(found)
    found = found[order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
    counts = np.add.reduceat(table[-1][order], first) if len(first) else table[-1]
    return table[:-1, order[first]], counts, found[first]


def _sums(counts: np.ndarray) -> list[int]:
    return [int(counts.sum()), len(counts), *(int((counts == n).sum()) for n in (1, 2, 3, 4))]


class HashArrays:
    """Sorted arrays of a model in a folder, one set for each shard, mapped into memory where they are read."""

    def __init__(self, folder: str, bits: int) -> None:
        self.folder, self.bits, self.mapped = folder, bits, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"mapped": {}}

    def save(self, name: str, shard: int, values: np.ndarray) -> None:
        """Write in one step, so that a repeated task replaces a file by an equal one; numbers take the least bytes they need."""
        os.makedirs(self.folder, exist_ok=True)
        path = f"{self.folder}/{name}-{shard}.npy"
        part = f"{path}.{os.getpid()}"
        with open(part, "wb") as file:
            np.save(file, values.astype(np.min_scalar_type(values.max())))
        os.replace(part, path)

    def get(self, name: str, shard: int) -> np.ndarray | None:
        """An array, or None where the shard has nothing."""
        path = f"{self.folder}/{name}-{shard}.npy"
        if path not in self.mapped:
            self.mapped[path] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.mapped[path]

    def _asked(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard the places of its hashes, and the hashes in order."""
        order = np.argsort(hashes)
        ordered = hashes[order]
        ends = np.searchsorted(ordered >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for shard, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            if b > a:
                yield shard, order[a:b], ordered[a:b]

    def save_words(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Words by ascending hash, with their counts and their ranks by count."""
        ranks = np.empty(len(counts), np.uint64)
        ranks[np.argsort(counts.max() - counts, kind="stable")] = np.arange(len(counts))
        for name, values in (("hashes", hashes), ("counts", counts), ("ranks", ranks)):
            self.save(name, shard, values)

    def words(self, hashes: np.ndarray, *names: str) -> list[np.ndarray]:
        """The number of each word (0: unknown), and what the arrays ``names`` hold for it."""
        found = [np.zeros(len(hashes), np.uint64) for _ in ("ranks", *names)]
        for shard, places, asked in self._asked(hashes):
            held = self.get("hashes", shard)
            if held is not None:
                at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
                hit = held[at] == asked
                for values, name in zip(found, ("ranks", *names), strict=True):
                    values[places[hit]] = self.get(name, shard)[at[hit]]
                found[0][places[hit]] = found[0][places[hit]] + np.uint64(1) << np.uint64(self.bits) | np.uint64(shard)
        found[0][hashes == START] = START_NUMBER
        return found

    def save_table(self, name: str, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Ascending keys of one shard with a row of values each; equal rows are stored once.

        The leading bits of a key are given by its place: the keys lie in about a sixteenth to an eighth as many
        buckets, and the 32 bits after those of the bucket are stored. So an unknown key is taken for a known one
        in under 4 of 10^9 cases, whatever the size of the table.
        """
        _, first, codes = np.unique(_hash(values.T), return_index=True, return_inverse=True)
        depth = np.uint64(max(1, len(keys).bit_length() - 4))
        keys = keys << np.uint64(self.bits)
        buckets = np.arange(1 << int(depth), dtype=np.uint64) << np.uint64(64) - depth
        self.save(f"{name}-starts", shard, np.r_[np.searchsorted(keys, buckets), len(keys)])
        self.save(f"{name}-keys", shard, keys << depth >> np.uint64(32))
        self.save(f"{name}-codes", shard, codes)
        self.save(f"{name}-values", shard, values[first])

    def find(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """Rows of ``width`` values for ``keys``; zeros where a key is missing."""
        found = np.zeros((len(keys), width), np.uint64)
        for shard, places, asked in self._asked(keys):
            starts = self.get(f"{name}-starts", shard)
            if starts is None:
                continue
            held = self.get(f"{name}-keys", shard)
            depth = np.uint64((len(starts) - 1).bit_length() - 1)
            asked = asked << np.uint64(self.bits)
            bucket = (asked >> np.uint64(64) - depth).astype(np.int64)
            asked = asked << depth >> np.uint64(32)
            low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            high = end
            for _ in range(int((high - low).max()).bit_length()):
                middle = (low + high) // 2
                under = (low < high) & (held[np.minimum(middle, len(held) - 1)] < asked)
                low, high = np.where(under, middle + 1, low), np.where(under, high, middle)
            hit = (low < end) & (held[np.minimum(low, len(held) - 1)] == asked)
            found[places[hit]] = self.get(f"{name}-values", shard)[self.get(f"{name}-codes", shard)[low[hit]]]
        return found


def discounts(n: list[int]) -> np.ndarray:
    """Discount for counts of 0, 1, 2 and 3 or more (Chen and Goodman)."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    found = [k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class NgramModel:
    """Totals of a model and its arrays."""

    arrays: HashArrays
    order: int
    tokens: int
    vocabulary: int
    #: Number of different word pairs, and share of the chances that is left for unknown words.
    pairs: int
    word_rest: float
    #: Discounts for n-grams of each length from 1 on.
    discounts: list[np.ndarray]

    def score(self, rows: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by smoothed words and by the model."""
        flat, begins = _with_ends(rows, self.order)
        token = flat != START
        numbers, count, before = self.arrays.words(flat, "counts", "before")
        known, grams = (count > 0) & token, _grams(numbers, self.order)
        base = np.log10((count + SMOOTHING) / (self.tokens + SMOOTHING * (self.vocabulary + 1)))
        chance = (before - self.discounts[0][np.minimum(before, 3)]) / max(self.pairs, 1)
        chance += self.word_rest / (self.vocabulary + 1)
        for n, cut in enumerate(self.discounts[1:], 2):
            context = _hash(grams[-n:-1])
            after = self.arrays.find(f"contexts{n}", context, 4)
            count = self.arrays.find(f"grams{n}", _keys(context, grams[-1], self.arrays.bits), 1)[:, 0]
            seen = count - cut[np.minimum(count, 3)] + after[:, 1:] @ cut[1:] * chance
            chance = np.where(after[:, 0] > 0, seen / np.maximum(after[:, 0], 1), chance)
        add = lambda x: np.add.reduceat(np.where(token, x, 0), begins)
        return {"n_tokens": add(1), "n_known": add(known), "base_score": add(base), "score": add(np.log10(chance))}


def _flushes(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[np.ndarray]:
    """Hashes of whole texts, about ``FLUSH_TOKENS`` at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(_with_ends(batch.column(0), order)[0])
        size += len(held[-1])
        if size >= FLUSH_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _number_words(hashed: DataFrame, arrays: HashArrays) -> tuple[int, int]:
    """Write the arrays of all words; the numbers of tokens and of different words."""
    bits = arrays.bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in _flushes(batches, 1):
            yield pa.RecordBatch.from_pylist(_blocks(flat[None], np.ones(len(flat), np.uint64), flat, bits), BLOCK)

    def store(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        _, counts, hashes = _merged(table.to_pylist(), 1, lambda rows: rows[0])
        arrays.save_words(shard, hashes, counts)
        return pa.Table.from_pylist([{"shard": shard, "length": 0, "sums": _sums(counts)}], BLOCK)

    stored = hashed.mapInArrow(count, BLOCK_DDL).groupBy("shard").applyInArrow(store, BLOCK_DDL)
    found = stored.agg(F.sum(F.col("sums")[0]), F.sum(F.col("sums")[1])).first()
    return found[0] or 0, found[1] or 0


def train_ngrams(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all words and n-grams of ``text`` up to ``order`` words and write the model's arrays.

    There are as many files of a kind as the next power of two over ``spark.sql.shuffle.partitions``.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = texts.sparkSession
    location = urlparse(fresh_dir(spark, "ngrams"))
    if location.scheme not in ("", "file"):
        raise ValueError("the folder in spark.checkpoint.dir must be mounted on the workers")
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    arrays = HashArrays(location.path, bits)
    hashed = texts.select(hashed_words(F.col("text")))
    tokens, vocabulary = _number_words(hashed, arrays)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in _flushes(batches, order):
            rows = _grams(arrays.words(flat)[0], order)[:, flat != START]
            yield pa.RecordBatch.from_pylist(_blocks(rows, np.ones(rows.shape[1], np.uint64), _places(rows, bits), bits), BLOCK)

    def store(n: int) -> Callable[[pa.Table], pa.Table]:
        """Write a shard's n-grams of ``n`` words, and count for each shorter one the words seen before it."""

        def stored(table: pa.Table) -> pa.Table:
            shard, given = table.column("shard")[0].as_py(), table.to_pylist()
            out = [row for row in given if row["sums"]]
            if n == 1:
                rows, counts, _ = _merged(given, 1, lambda rows: rows[0])
                if len(counts):
                    ranks = arrays.get("ranks", shard)
                    before = np.zeros(len(ranks), np.uint64)
                    before[(rows[0] >> np.uint64(bits)) - np.uint64(1)] = counts
                    arrays.save("before", shard, before[ranks])
            else:
                rows, counts, keys = _merged(given, n, lambda rows: _keys(_hash(rows[:-1]), rows[-1], bits))
                if len(counts):
                    arrays.save_table(f"grams{n}", shard, keys, counts[:, None])
                    context = _hash(rows[:-1])
                    by_context = np.argsort(context)
                    context, seen = context[by_context], counts[by_context]
                    first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
                    few = [np.add.reduceat(np.minimum(seen, 3) == i, first, dtype=np.uint64) for i in (1, 2, 3)]
                    arrays.save_table(f"contexts{n}", shard, context[first], np.stack([np.add.reduceat(seen, first), *few], 1))
                out += _blocks(rows[1:], np.ones(len(counts), np.uint64), _places(rows[1:], bits), bits)
            out.append({"shard": shard, "length": n, "sums": _sums(counts)})
            return pa.Table.from_pylist(out, BLOCK)

        return stored

    counted = hashed.mapInArrow(count, BLOCK_DDL)
    for n in range(order, 0, -1):
        counted = counted.groupBy("shard").applyInArrow(store(n), BLOCK_DDL)
    sums = np.zeros((order + 1, 6), np.int64)
    for length, *found in counted.groupBy("length").agg(*(F.sum(F.col("sums")[i]) for i in range(6))).collect():
        sums[length] = found
    cuts = [discounts(found[2:].tolist()) for found in sums[1:]]
    pairs, kinds, once, twice = sums[1, :4].tolist()
    rest = float(cuts[0][1:] @ [once, twice, kinds - once - twice]) / pairs if pairs else 1.0
    return NgramModel(arrays, order, tokens, vocabulary, pairs, rest, cuts)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SCORE_TOKENS`` tokens each, or one text."""
    ends, start = batch.column(1).offsets.to_numpy(), 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SCORE_TOKENS, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

    A null text is an empty one: its only token is the end. Repeated rows are scored each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_tokens", "n_known", "base_score", "score"]
        for part in (part for batch in batches for part in _slices(batch)):
            found = model.score(part.column(1))
            columns = [pa.array(found[n], pa.int64() if n[:2] == "n_" else pa.float64()) for n in names]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return docs.select("doc_id", hashed_words(F.col("text")).alias("hashes")).mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document by a model that saw no held-out document."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 10) == 0
    model = train_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
