"""Quality of a text by a linear-chain conditional random field over its lines.

Each line is good or bad. What speaks for either is the look of the line and of the lines around it,
and how often good and bad lines follow each other. Forward and backward sums give every line's chance
to be good; weighted by length, these chances make up the quality of the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fiscalflow.llm.sampling import bounded_sample, remainder
from fiscalflow.session import read_table

#: Most labelled texts that the field is trained on.
SAMPLE_TEXTS = 6000
GOOD_FROM = 0.3
#: Texts whose lines are looked at together.
SLICE = 200

#: Shares of a line above which it gets another feature.
SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
WORD_LENGTHS = np.array([2, 4, 6, 8, 12, 20])
LINE_LENGTHS = np.array([0, 20, 60, 150, 400, 1500])

LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, INNER = range(7)


def _byte_kinds() -> np.ndarray:
    """The kind of each byte of a UTF-8 text; characters beyond ASCII count as lower-case letters."""
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[ord("a") : ord("z") + 1] = kinds[0xC0:] = LOWER
    kinds[ord("A") : ord("Z") + 1] = UPPER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[list(b" \t\n\x0b\x0c\r")] = SPACE
    kinds[list(b".,;:?'\"()-")] = MARK
    kinds[0x80:0xC0] = INNER
    return kinds


KINDS = _byte_kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (0 or 1) and length in bytes of all lines, and the number of lines of each text.

    Lines end at ``\\n``. A text has one line more than that, so an empty text has one empty line.
    """
    lines_of = [text.split("\n") for text in texts]
    raw = np.frombuffer("".join(text + "\n" for text in texts).encode(), np.uint8)
    ends = np.flatnonzero(raw == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    kinds = KINDS[raw]
    lower, upper, digit, symbol = (
        np.add.reduceat(kinds == kind, starts, dtype=np.int64) for kind in (LOWER, UPPER, DIGIT, SYMBOL)
    )
    words, distinct, repeated = [], [], []
    for lines in lines_of:
        seen = set()
        for line in lines:
            found = line.split()
            words.append(len(found))
            distinct.append(len(set(found)))
            repeated.append(bool(found) and line in seen)
            seen.add(line)
    words, distinct, sizes = np.array(words), np.array(distinct), ends - starts
    share = lambda part, whole: (part / np.maximum(whole, 1))[:, None] > SHARES
    last = np.where(sizes > 0, kinds[ends - 1], SPACE)
    features = np.hstack([
        np.ones((len(ends), 1), bool),
        share(upper, upper + lower),
        share(symbol, sizes),
        share(digit, sizes),
        share(words - distinct, words),
        (sizes / np.maximum(words, 1))[:, None] > WORD_LENGTHS,
        sizes[:, None] > LINE_LENGTHS,
        (last == MARK)[:, None],
        np.array(repeated)[:, None],
    ])
    return features.astype(np.uint8), sizes, np.array([len(lines) for lines in lines_of])


WIDTH = line_features([""])[0].shape[1]


class LineField:
    """Conditional random field over the lines of texts, with labels 0 (bad) and 1 (good)."""

    def __init__(self) -> None:
        #: What a feature of the line before, of the line itself and of the next one adds to label 1.
        self.weights = np.zeros((3, WIDTH))
        #: What each pair of labels in a row adds.
        self.turns = np.zeros((2, 2))

    def _evidence(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What speaks for label 1 in each line, its neighbours within the text included."""
        before, own, after = (features @ weights for weights in self.weights)
        first = np.cumsum(counts) - counts
        last = np.cumsum(counts) - 1
        before, after = np.roll(before, 1), np.roll(after, -1)
        before[first] = after[last] = 0
        return before + own + after

    def sums(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward and backward sums of every line, each scaled to add up to 1, and its weights.

        All texts are walked side by side, the longest first, so that those still going on are a prefix.
        """
        evidence = np.clip(self._evidence(features, counts), -30, 30)
        weights, turns = np.exp(np.stack([-evidence, evidence], 1) / 2), np.exp(self.turns)
        order = np.argsort(-counts, kind="stable")
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        forward, backward = weights.copy(), np.ones_like(weights)
        forward[starts] /= forward[starts].sum(1, keepdims=True)
        for step in range(1, sizes[0]):
            rows = starts[: going[step]] + step
            value = weights[rows] * (forward[rows - 1] @ turns)
            forward[rows] = value / value.sum(1, keepdims=True)
        for step in range(sizes[0] - 1, 0, -1):
            rows = starts[: going[step]] + step
            value = (weights[rows] * backward[rows]) @ turns.T
            backward[rows - 1] = value / value.sum(1, keepdims=True)
        return forward, backward, weights

    def chances(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of each line to be good."""
        forward, backward, _ = self.sums(features, counts)
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def train(
        self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 0.05, decay: float = 3e-4
    ) -> None:
        """Learn from texts given by their lines' features; every line has the label of its text."""
        draw = np.random.default_rng(12)
        state = np.zeros((2, 3 * WIDTH + 4))
        for step in range(1, 1 + epochs * max(1, len(texts) // batch)):
            chosen = draw.choice(len(texts), min(batch, len(texts)), replace=False)
            counts = np.array([len(texts[i]) for i in chosen])
            features = np.concatenate([texts[i] for i in chosen]).astype(float)
            # Each text counts alike, however many lines it has.
            share = np.repeat(1 / (counts * len(chosen)), counts)
            label = np.repeat(labels[chosen], counts)
            forward, backward, weights = self.sums(features, counts)
            both = forward * backward
            error = (label - both[:, 1] / both.sum(1)) * share
            gradient = np.zeros((3, WIDTH))
            inner = np.ones(len(label), bool)
            inner[np.cumsum(counts) - 1] = False
            here = np.flatnonzero(inner)
            gradient[0] = error[here + 1] @ features[here]
            gradient[1] = error @ features
            gradient[2] = error[here] @ features[here + 1]
            pairs = forward[here][:, :, None] * np.exp(self.turns) * (weights * backward)[here + 1][:, None, :]
            expected = (pairs / pairs.sum((1, 2), keepdims=True) * share[here][:, None, None]).sum(0)
            found = np.diag(np.bincount(label[here].astype(int), share[here], 2))
            slope = np.concatenate([gradient.ravel(), (found - expected).ravel()])
            slope -= decay * np.concatenate([self.weights.ravel(), self.turns.ravel()])
            state[0] += 0.1 * (slope - state[0])
            state[1] += 0.01 * (slope**2 - state[1])
            move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
            self.weights += move[:-4].reshape(3, WIDTH)
            self.turns += move[-4:].reshape(2, 2)


@F.arrow_udf(BinaryType())
def packed_features(texts: pa.Array) -> pa.Array:
    """The features of a text's lines as bytes, ``WIDTH`` for each line."""
    return pa.array([line_features([text.as_py() or ""])[0].tobytes() for text in texts], pa.binary())


def train_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Train on at most ``SAMPLE_TEXTS`` labelled rows: ``text`` of ``docs``, ``quality`` of ``labels``.

    Null labels and labels without a text are left out. Without any label all texts score 0.5.
    """
    marked = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", SAMPLE_TEXTS)
    # The sample's size is bounded, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    rows = rows.select("doc_id", "quality", packed_features("text").alias("lines")).limit(2 * SAMPLE_TEXTS)
    field, found = LineField(), sorted(rows.collect(), key=lambda row: (row.doc_id, row.quality, row.lines))
    if found:
        texts = [np.frombuffer(row.lines, np.uint8).reshape(-1, WIDTH) for row in found]
        field.train(texts, np.array([row.quality for row in found], float))
    return field


def judged(text: Column, field: LineField, spark: SparkSession) -> Column:
    """``score``, a text's quality from 0 to 1, and the ``bad_lines``, counted from 0.

    A line is bad if its chance to be good is below one half. A null text counts as an empty one,
    which has one empty line.
    """
    shared = spark.sparkContext.broadcast(field)

    @F.arrow_udf("score double, bad_lines array<int>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, bad = [], []
        for start in range(0, len(texts), SLICE):
            part = [text.as_py() or "" for text in texts[start : start + SLICE]]
            features, sizes, counts = line_features(part)
            chances, weights = shared.value.chances(features, counts), sizes + 1
            first = np.cumsum(counts) - counts
            scores.append(np.add.reduceat(chances * weights, first) / np.add.reduceat(weights, first))
            bad += [np.flatnonzero(lines < 0.5).astype(np.int32) for lines in np.split(chances, first[1:])]
        found = [pa.array(np.concatenate(scores)) if scores else pa.array([], pa.float64()), pa.array(bad, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(found, ["score", "bad_lines"])

    return judge(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a field that saw no held-out label."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = remainder("doc_id", 5) == 0
    field = train_field(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), judged(F.col("text"), field, spark).alias("x"))
    predicted = (F.col("x.score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "x.score", predicted, "x.bad_lines")
