"""Quality rules kept as a ledger: measure once, decide as often as policies change.

``rule_ledger`` evaluates every rule of ``RULES`` on each text and stores one bit per failed rule
beside the measurements. A policy is a set of rules, so applying a new policy version or asking
what each rule removes (``ablation``) reads the stored bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.text import bind, words
from fiscalflow.session import read_table

SYMBOLS = "#*$%&|<>"

#: Rule name and what fails it, given the measurements. The position is the rule's bit, so new
#: rules go to the end and old ledgers stay readable.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    ("few_words", lambda m: m.n_words < 50),
    ("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    ("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    ("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    ("short_words", lambda m: m.word_chars < 3 * m.n_words),
    ("long_words", lambda m: m.word_chars > 12 * m.n_words),
)
BASE_POLICY = ("few_words", "repeated_words")
#: Policy versions: the rules whose failure rejects a text.
POLICIES = {
    "base": BASE_POLICY,
    "v1": (*BASE_POLICY, "symbols", "repeated_lines", "short_words", "long_words"),
}


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    position = {name: bit for bit, (name, _) in enumerate(RULES)}
    return sum(1 << position[name] for name in set(rules))


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Windows are compared by 64-bit hash. Where any repeats, sorting (hash, position) puts equal
    windows side by side, and the words they cover are counted along the sorted positions, so the
    cost stays close to linear for texts of any length.
    """

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, k: F.coalesce(F.get(ordered, k - 1).h == x.h, F.lit(False))
            | F.coalesce(F.get(ordered, k + 1).h == x.h, F.lit(False)),
        )
        return bind(
            F.sort_array(F.transform(repeated, lambda x: x.i)),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, width: total + width,
            ),
        )

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
            bind(F.sort_array(placed), covered)
        )

    none = F.lit(0).cast("long")
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2])
    )
    return F.when(F.size(tokens) < 4, none).otherwise(bind(hashes, count))


def measurements(text: Column) -> Column:
    """Struct of the measurements that the rules read, from one split of the text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    split = bind(
        words(text),
        lambda w: F.struct(w.alias("words"), lines.alias("lines"), F.array_join(w, "").alias("visible")),
    )
    return bind(
        split,
        lambda t: F.struct(
            F.size(t.words).cast("long").alias("n_words"),
            F.length(t.visible).cast("long").alias("word_chars"),
            (F.length(t.visible) - F.length(F.translate(t.visible, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(t.lines).cast("long").alias("n_lines"),
            (F.size(t.lines) - F.size(F.array_distinct(t.lines))).cast("long").alias("n_dup_lines"),
            bind(t.words, _repeat_words).alias("n_repeat_words"),
        ),
    )


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus struct ``ledger``: the measurements and ``failed``, a bit per failed rule.

    A null or empty text measures zero everywhere and fails ``few_words`` only. Every row gets its
    own entry, repeated rows too. An existing column named ``ledger`` is replaced.
    """

    def entry(m: Column) -> Column:
        failed = F.lit(0).cast("long")
        for bit, (_, fails) in enumerate(RULES):
            failed = failed.bitwiseOR(F.when(fails(m), F.lit(1 << bit)).otherwise(0).cast("long"))
        return F.struct(m.alias("m"), failed.alias("failed"))

    return docs.withColumn("ledger", bind(measurements(F.col(text)), entry))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("ledger.failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it rejects.

    Counts come from one aggregate over the distinct bit masks, at most two to the number of rules.
    """
    failed = F.col("ledger.failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    masks = ledger.groupBy(failed.alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).alias("bit")) for n in POLICIES[policy]))
    hit = F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)
    alone = F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)
    return (
        masks.withColumn("r", F.explode(rules))
        .groupBy("r.rule")
        .agg(F.sum(hit).alias("n_failed"), F.sum(alone).alias("n_only"))
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and the verdict of policy ``v1`` for every document."""
    ledger = rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    m = "ledger.m."
    return ledger.select(
        "doc_id",
        *(m + name for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows whose text passes the policy, with the columns of ``docs``."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    # The row travels as one column, so that none of its names can meet the ledger's.
    return rule_ledger(docs.select(row.alias("row"), "text")).where(passes(policy)).select("row.*")
