"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its largest response, and a
softmax over those gives the language. The network is trained in numpy on a bounded sample of
labelled texts, and applied to all windows of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.sampling import remainder, sample_of_each
from fiscalflow.session import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Most labelled texts that the network is trained on, dealt over all languages.
SAMPLE_TEXTS = 3000
UNKNOWN = "und"
KIND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
#: Windows that the network reads at once, and texts that are cut into windows at once.
BLOCK, SLICE = 512, 200


def windows(text: str) -> np.ndarray:
    """All bytes of a text as rows of ``WINDOW`` bytes; the last row is filled up with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.ravel()[: len(data)] = data
    return rows


class ByteNetwork:
    """Embedding-free convolution: a filter of width k is k tables of one weight per byte value."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.kernels = [draw.normal(0, 0.3, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.dense = draw.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter per window, and where it was."""
        found, places = [], []
        for kernel in self.kernels:
            span = WINDOW - len(kernel) + 1
            response = kernel[0][rows[:, :span]]
            for j in range(1, len(kernel)):
                response += kernel[j][rows[:, j : j + span]]
            at = response.argmax(1)
            found.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            places.append(at)
        return np.maximum(np.concatenate(found, 1) + self.bias, 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        parts = []
        for start in range(0, len(rows), BLOCK):
            parts.append(_softmax(self._fast_pooled(rows[start : start + BLOCK]) @ self.dense + self.offset))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _fast_pooled(self, rows: np.ndarray) -> np.ndarray:
        """``pooled`` without places, with one table look-up for two neighbouring bytes."""
        pairs = rows[:, :-1].astype(np.uint16) << 8 | rows[:, 1:]
        found = []
        for kernel in self.kernels:
            span, response = WINDOW - len(kernel) + 1, None
            for j in range(0, len(kernel), 2):
                if j + 1 < len(kernel):
                    table = (kernel[j][:, None] + kernel[j + 1][None]).reshape(65536, FILTERS)
                    part = table.take(pairs[:, j : j + span], 0)
                else:
                    part = kernel[j].take(rows[:, j : j + span], 0)
                response = part if response is None else np.add(response, part, out=response)
            found.append(response.max(1))
        return np.maximum(np.concatenate(found, 1) + self.bias, 0)

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with Adam; only the places that won the pooling get gradients.

        Every window is seen once, and again until there were ``steps`` batches.
        """
        draw = np.random.default_rng(1)
        weights = [*self.kernels, self.bias, self.dense, self.offset]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(max(1, -(-steps * batch // len(rows)))):
            for chosen in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // batch)):
                x, n = rows[chosen], len(chosen)
                hidden, places = self.pooled(x)
                error = _softmax(hidden @ self.dense + self.offset)
                error[np.arange(n), labels[chosen]] -= 1
                error /= n
                back = (error @ self.dense.T) * (hidden > 0)
                gradients = []
                for k, (kernel, at) in enumerate(zip(self.kernels, places, strict=True)):
                    gradient = np.zeros_like(kernel)
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(kernel)):
                        seen = x[np.arange(n)[:, None], at + j]
                        np.add.at(gradient[j], (seen, np.arange(FILTERS)[None]), own)
                    gradients.append(gradient)
                gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """Train on at most ``SAMPLE_TEXTS`` rows of ``doc_id``, ``text`` and ``lang``, some of each language.

    Rows without a text or language are left out; None if no row remains.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sample = sample_of_each(rows, "doc_id", "lang", SAMPLE_TEXTS).collect()
    if not sample:
        return None
    sample.sort(key=lambda row: (row.lang, row.text))
    network = ByteNetwork(sorted({row.lang for row in sample}))
    number = {lang: i for i, lang in enumerate(network.languages)}
    cut = [(windows(row.text), number[row.lang]) for row in sample]
    network.train(np.concatenate([w for w, _ in cut]), np.repeat([n for _, n in cut], [len(w) for w, _ in cut]))
    return network


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the language's mean probability over all windows.

    ``und`` with score 0 for null texts, texts without a letter, and where nothing was learned.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing

    def judge(texts: pa.Array) -> pa.Array:
        cut = [windows(text.as_py() or "") for text in texts]
        counts = np.array([len(rows) for rows in cut])
        chances = network.probabilities(np.concatenate(cut)).astype(np.float64)
        mean = np.add.reduceat(chances, np.cumsum(counts) - counts) / counts[:, None]
        best = pa.array(network.languages, pa.string()).take(pa.array(mean.argmax(1)))
        return pa.StructArray.from_arrays([best, pa.array(np.minimum(mean.max(1), 1.0))], ["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [judge(texts.slice(start, SLICE)) for start in range(0, len(texts), SLICE)]
        return pa.concat_arrays(parts or [pa.array([], KIND)])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a network that saw no held-out document."""
    docs = read_table(spark, root, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    network = train_network(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", identify(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def keep_known_languages(docs: DataFrame, labelled: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in a language learned from ``labelled``."""
    found = docs.select(F.struct("*").alias("row"), identify(F.col("text"), train_network(labelled)).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
