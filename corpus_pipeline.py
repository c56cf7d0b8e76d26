"""Prepare a text corpus: filter, deduplicate, mix and tokenize documents in five stages.

Each stage is a function of (spark, docs, root): ``docs`` is what the stage before it kept, and
``root`` the folder of the input tables. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.llm import bpe, language, mixing, rules, simhash
from fiscalflow.session import materialize, read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the texts that pass the current quality policy."""
    return rules.keep_good(docs)


def languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the texts in a language that the labelled documents teach."""
    return language.keep_known_languages(docs, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one text of each near-duplicate class: 3-word shingles, at most 2 differing bits."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=2)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out texts until the sources stand at their target weights."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token count and digests of each text."""
    return bpe.token_digests(docs)


STAGES = [
    ("quality rules", quality),
    ("language identification", languages),
    ("near duplicates", near_duplicates),
    ("source mixture", mixture),
    ("tokenization", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
