"""Toxicity score of a text by a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term, and the product of two
terms' vectors scores the pair: an insult next to the name of a group can weigh more than the sum
of both, which a linear model cannot express.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.sampling import bounded_sample, remainder
from fiscalflow.llm.text import bind, lower_ascii
from fiscalflow.session import read_table

HASHED_TERMS = 1 << 20
FACTORS = 4
#: Most labelled texts that the machine is trained on.
SAMPLE_TEXTS = 6000
#: Terms get weights if they are in this share of the training texts, or if label 1 is more
#: frequent with them than chance explains, by so many standard deviations. All others weigh
#: nothing, so the many rare words of a long text add no noise.
COMMON_SHARE, LEAST_DEVIATIONS = 0.05, 4.0
STEM = 4
TOXIC_FROM = 0.7


def terms(text: Column) -> Column:
    """Distinct hashed terms of a text: its words and, for inflected forms, their first letters.

    Words are runs of letters and digits, A to Z lower-cased.
    """
    number = lambda term: F.pmod(F.xxhash64(term), F.lit(HASHED_TERMS)).cast("int")
    found = F.array_distinct(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return bind(
        found,
        lambda words: F.array_distinct(
            F.concat(
                F.transform(words, number),
                F.transform(words, lambda word: number(F.concat(F.substring(word, 1, STEM), F.lit("-")))),
            )
        ),
    )


class FactorizationMachine:
    """Second-order machine for binary features, trained with Adam on the logistic loss."""

    def __init__(self) -> None:
        self.slot = np.full(HASHED_TERMS, -1, np.int32)
        self.bias = 0.0
        self.weights = np.zeros((0, FACTORS + 1), np.float32)

    def _sums(self, borders: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Known features with their texts, and per text the sums of weights, factors and squares."""
        texts, slots = np.repeat(np.arange(len(borders) - 1), np.diff(borders)), self.slot[values]
        texts, slots = texts[slots >= 0], slots[slots >= 0]
        own = self.weights[slots]
        total = lambda x: np.bincount(texts, x, len(borders) - 1)
        sums = np.stack([total(own[:, f]) for f in range(FACTORS + 1)], 1)
        return texts, slots, sums, total((own[:, 1:] ** 2).sum(1))

    def score(self, borders: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for texts given as slices of ``values``."""
        _, _, sums, squares = self._sums(borders, values)
        return self._chance(sums, squares)

    def _chance(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        z = self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def train(
        self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.03, decay: float = 2e-4
    ) -> None:
        draw = np.random.default_rng(5)
        share = np.clip(labels.mean(), 0.001, 0.999)
        everything, sizes = np.concatenate(texts), [len(x) for x in texts]
        seen = np.bincount(everything, minlength=HASHED_TERMS)
        marked = np.bincount(everything, np.repeat(labels, sizes), HASHED_TERMS)
        excess = marked - seen * share >= LEAST_DEVIATIONS * np.sqrt(seen * share * (1 - share))
        known = np.flatnonzero((seen >= max(3, COMMON_SHARE * len(texts))) | (excess & (seen >= 3)))
        self.slot[known] = np.arange(len(known))
        self.weights = draw.normal(0, 0.01, (len(known), FACTORS + 1)).astype(np.float32)
        self.weights[:, 0] = 0
        self.bias = float(np.log(share / (1 - share)))
        first, second, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        for _ in range(-(-steps * batch // len(texts))):
            for chosen in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // batch)):
                borders = np.cumsum([0, *(len(texts[i]) for i in chosen)])
                rows, slots, sums, squares = self._sums(borders, np.concatenate([texts[i] for i in chosen]))
                error = (self._chance(sums, squares) - labels[chosen]) / len(chosen)
                gradient = decay * self.weights
                gradient[:, 0] += np.bincount(slots, error[rows], len(known))
                for f in range(1, FACTORS + 1):
                    pull = error[rows] * (sums[rows, f] - self.weights[slots, f])
                    gradient[:, f] += np.bincount(slots, pull, len(known))
                step += 1
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                self.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
                self.bias -= rate * float(error.sum())


def train_machine(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Train on at most ``SAMPLE_TEXTS`` labelled rows: ``text`` of ``docs``, ``toxic`` of ``labels``.

    Null labels and labels without a text are left out. Without any label all texts score 0.5.
    """
    marked = bounded_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", SAMPLE_TEXTS)
    # The sample's size is bounded, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("toxic", terms(F.col("text")).alias("terms"), "doc_id")
    table = rows.limit(2 * SAMPLE_TEXTS).toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    machine = FactorizationMachine()
    if table.num_rows:
        texts = [np.asarray(x.values) for x in table.column("terms").combine_chunks()]
        machine.train(texts, table.column("toxic").to_numpy().astype(float))
    return machine


def toxicity(text: Column, machine: FactorizationMachine, spark: SparkSession) -> Column:
    """Score of a text column, 0 to 1; the machine is broadcast, its size is fixed by ``HASHED_TERMS``."""
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scores(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(rows.offsets.to_numpy(), rows.values.to_numpy()), pa.float64())

    return scores(terms(text))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a machine that saw no held-out label."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = remainder("doc_id", 3) == 1
    machine = train_machine(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), machine, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
