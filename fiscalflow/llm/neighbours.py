"""Nearest neighbours by inner product with a hash-prefix forest.

Every tree of the forest gives each vector a long string of hash bits and keeps the strings
sorted. A query goes down each tree to the vectors that share its longest prefix, then up in all
trees at once, one bit at a time, until enough candidates share a prefix with it in some tree.
Only candidates are compared with the query.

Rows are dealt into blocks of about ``BLOCK_ROWS``, each with a forest of its own, and all blocks
answer all queries; a query's best matches are then merged. So memory depends on the block size
alone, and recall does not fall as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.session import read_table

TREES = 16
STRING_BITS = 24
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096
#: Candidates, repeats in several trees counted, as a multiple of the block's rows. Set so that
#: unclustered vectors, the hardest case, keep a recall of over 0.9.
REACH = 2.0
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = STRING_BITS, seed: int = 11):
        self.bits = bits
        planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], bits))
        self.planes = planes
        hashed = self.strings(vectors)
        self.order = np.argsort(hashed, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashed, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one row per tree; bit j is the side of the tree's plane j."""
        weights = 1 << np.arange(self.bits, dtype=np.int64)[::-1]
        return np.stack([(vectors @ plane > 0) @ weights for plane in self.planes])

    def ranges(self, queries: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query the range of the sorted array that shares the prefix reached.

        The prefix length is common to all trees: the longest that gives ``enough`` candidates.
        """
        hashed = self.strings(queries)
        low = np.zeros(hashed.shape, np.int64)
        high = np.full(hashed.shape, self.sorted.shape[1])
        open_ = np.ones(hashed.shape[1], bool)
        for drop in range(self.bits):
            start = hashed[:, open_] >> drop << drop
            a = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, start, strict=True)])
            b = np.stack([np.searchsorted(s, q) for s, q in zip(self.sorted, start + (1 << drop), strict=True)])
            done = (b - a).sum(0) >= enough
            at = np.flatnonzero(open_)[done]
            low[:, at], high[:, at] = a[:, done], b[:, done]
            open_[at] = False
            if not open_.any():
                break
        return low, high


def search_block(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best candidates of one block for each query, ties to the smaller id."""
    forest = Forest(rows)
    # A row is found in each tree at most once, so the second bound gives k rows besides the query.
    low, high = forest.ranges(queries, max(REACH * len(rows), TREES * (k + 1)))
    for q, query in enumerate(queries):
        near = np.zeros(len(rows), bool)
        for order, a, b in zip(forest.order, low[:, q], high[:, q], strict=True):
            near[order[a:b]] = True
        near &= ids != query_ids[q]
        chosen = np.flatnonzero(near)
        scores = rows[chosen] @ query
        if len(chosen) > k:
            least = np.partition(scores, -k)[-k]
            # Sums may differ in the last digits by the order of addition; keep near ties too.
            kept = scores >= least - 1e-9 * max(1.0, abs(least))
            chosen, scores = chosen[kept], scores[kept]
        exact = (rows[chosen] * query).sum(1)
        best = np.lexsort((ids[chosen], -exact))[:k]
        yield pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[chosen[best]], "score": exact[best]})


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is the condition that makes a row a
    query. Rows with its own id are no candidates. Null ids, and vectors that are null, empty,
    zero or hold null or non-finite components, take no part. All vectors must have one length.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v")
    )
    asked = usable.where(is_query)
    n_rows, n_queries = usable.count(), asked.count()
    blocks, parts = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = usable.select("vec_id", "v", F.lit(False).alias("asks"), dealt(blocks).alias("block"), every(parts).alias("part")).union(
        asked.select("vec_id", "v", F.lit(True), every(blocks), dealt(parts))
    )

    def search(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat(list(groups))
        asks = group["asks"].to_numpy()
        if asks.all() or not asks.any():
            return
        ids, values = group["vec_id"].to_numpy(), np.stack(group["v"].to_numpy())
        yield from _batched(search_block(values[~asks], ids[~asks], values[asks], ids[asks], k))

    found = both.groupBy("block", "part").applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _batched(frames: Iterator[pd.DataFrame], size: int = 500) -> Iterator[pd.DataFrame]:
    held = []
    for frame in frames:
        held.append(frame)
        if len(held) == size:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every 20th embedding."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
