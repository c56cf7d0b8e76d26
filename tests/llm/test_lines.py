"""Line quality against sums over all labellings, and on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from fiscalflow.llm import lines


def test_chances_match_all_labellings():
    draw = np.random.default_rng(2)
    field = lines.LineField()
    field.weights = draw.normal(0, 0.7, field.weights.shape)
    field.turns = draw.normal(0, 1, (2, 2))
    counts = np.array([3, 1, 5, 2])
    features = draw.integers(0, 2, (counts.sum(), lines.WIDTH)).astype(float)
    want = []
    for rows in np.split(features, np.cumsum(counts)[:-1]):
        evidence = rows @ field.weights[1]
        evidence[1:] += rows[:-1] @ field.weights[0]
        evidence[:-1] += rows[1:] @ field.weights[2]
        chances, total = np.zeros(len(rows)), 0
        for labels in itertools.product((0, 1), repeat=len(rows)):
            score = np.exp(evidence @ labels + sum(field.turns[pair] for pair in itertools.pairwise(labels)))
            chances += score * np.array(labels)
            total += score
        want += (chances / total).tolist()
    assert np.allclose(field.chances(features, counts), want)


def made_up_text(draw: random.Random, good: bool) -> str:
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 9)))
    if good:
        return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(draw.randrange(1, 7)))
    return "\n".join(" ".join([word() + "$$$"] * 12) for _ in range(draw.randrange(1, 7)))


def test_quality_of_made_up_texts(spark):
    draw = random.Random(6)
    rows = [(n, made_up_text(draw, n % 3 > 0), "x", n % 3 > 0) for n in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "word " * 50_000), (None, "a"), (0, rows[0][1]), (1003, "\n\n\n")]
    texts = [(n, text, "x") for n, text, *_ in rows + odd]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score string")
    marks = [(n, int(good), 0) for n, _, _, good in rows] + [(1000, 1, 0), (1, None, 0), (5000, 1, 0), (None, 1, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    field = lines.train_field(docs, labels.where("doc_id % 2 = 0 OR doc_id IS NULL"))
    found = docs.select("doc_id", "text", lines.judged(F.col("text"), field, spark).alias("x")).select("doc_id", "text", "x.*").collect()
    assert len(found) == len(texts) and all(0 <= row.score <= 1 for row in found)
    for row in found:
        if row.doc_id is not None and row.doc_id < 400:
            assert (row.score >= lines.GOOD_FROM) == (row.doc_id % 3 > 0)
    scores = {row.doc_id: row.score for row in found}
    assert scores[1000] == scores[1001]
    # Without any label every line is as likely good as bad.
    blank = lines.train_field(docs, labels.limit(0))
    assert {row.s for row in docs.select(lines.judged(F.col("text"), blank, spark).score.alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(lines.judged(F.col("text"), field, spark)).count() == 0


def test_bad_lines_are_named(spark):
    draw = random.Random(7)
    rows = [(n, made_up_text(draw, n % 2 > 0), n % 2) for n in range(300)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    field = lines.train_field(docs, spark.createDataFrame([row[::2] for row in rows], "doc_id long, quality int"))
    good, bad = made_up_text(draw, True), made_up_text(draw, False)
    mixed = spark.createDataFrame([("\n".join([good] * 4 + [bad] * 4),)], "text string")
    row = mixed.select(lines.judged(F.col("text"), field, spark).alias("x")).first().x
    first, size = 4 * (good.count("\n") + 1), 4 * (bad.count("\n") + 1)
    assert set(row.bad_lines) >= set(range(first + 1, first + size)) and min(row.bad_lines) >= first - 1
