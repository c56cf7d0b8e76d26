"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Two texts are linked when their 64-bit fingerprints differ in at most ``distance`` bits, and the
classes are the connected components of those links.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fiscalflow.llm.components import connected_components
from fiscalflow.session import materialize, read_table

BITS = 64


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are lower-cased (A to Z) and split at ASCII white space, which is what the methods of
    ``bytes`` do. A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(shingle, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8", len(tokens) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    return prints(text)


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` bits agree under one of them.

    Pagh's construction: bit i gets a non-zero vector of ``distance + 1`` bits, and the mask of
    vector v keeps the bits whose vector has an odd product with v. Any ``distance`` differing
    bits leave some v that is orthogonal to all their vectors, and its mask hides them.
    """
    vectors = (1 << (distance + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``f`` within ``distance`` bits.

    Fingerprints alone in every covering table have no partner. The others are compared without
    listing pairs: two lie within an even distance exactly if flipping up to half as many bits of
    each can give the same value, so each value links its fingerprints to the smallest of them.
    The rows grow with the fingerprints, however many share a table entry.
    """
    if distance % 2 or distance < 2:
        raise ValueError("distance must be an even number of bits, 2 or more")
    keys = [
        F.struct(F.lit(t).alias("t"), F.col("f").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(covering_masks(distance))
    ]
    table = prints.select("f", F.inline(F.array(*keys)))
    shared = table.groupBy("t", "key").agg(F.min("f").alias("low"), F.max("f").alias("high")).where("low != high")
    partnered = table.join(shared, ["t", "key"], "left_semi").select("f").distinct()
    flips = [
        F.lit(_signed(sum(1 << i for i in chosen)))
        for n in range(distance // 2 + 1)
        for chosen in combinations(range(BITS), n)
    ]
    near = partnered.select("f", F.explode(F.array(*flips)).alias("flip")).select(
        "f", F.col("f").bitwiseXOR(F.col("flip")).alias("at")
    )
    meeting = near.groupBy("at").agg(F.min("f").alias("low"), F.max("f").alias("high")).where("low != high")
    return near.join(meeting, "at").where("f != low").select(F.col("low").alias("a"), F.col("f").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``f`` (fingerprint), ``component_id`` and ``root`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the class, null if all its ids are null;
    ``root`` is the smallest fingerprint of the class and never null. Repeated rows stay repeated.
    An empty table gives an empty result.
    """
    rows = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("f")), "fingerprints")
    prints = rows.groupBy("f").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("f"), distance)).withColumnRenamed("node", "f")
    classes = prints.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    ids = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(ids, "root").select("f", "root", "component_id"), "f")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate class: the one with the smallest ``doc_id``.

    Of several rows with that id and fingerprint one stays. The choice is made on ids and
    fingerprints; texts move once, to meet it.
    """
    chosen = (
        near_duplicates(docs, shingle, distance)
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "f")).alias("best"))
        .select(F.col("best.doc_id").alias("best_id"), F.col("best.f").alias("best_f"))
    )
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), fingerprint(F.col("text"), shingle).alias("f"))
    match = F.col("id").eqNullSafe(F.col("best_id")) & (F.col("f") == F.col("best_f"))
    return whole.join(chosen, match, "left_semi").dropDuplicates(["id", "f"]).select("row.*")
