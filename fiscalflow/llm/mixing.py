"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash. A source takes whole copies of all its documents as far as its
budget reaches, and then the documents whose hash lies below a threshold. The threshold comes from
a histogram of words by hash bucket; only the bucket in which the budget ends is looked at more
closely. Nothing is sorted, reruns agree, and a larger budget takes a superset of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.llm.text import count_words
from fiscalflow.session import materialize, read_table

MAX_REPEATS = 3
BUCKET_SHIFT = 48
#: Parts into which each source is dealt to meet its plan, so that no task holds a whole source.
PARTS = 256


def cyclic_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating, for sources in code-point order (``rank`` from 1)."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources share the words of all of them by weight, but none gets more than ``MAX_REPEATS``
    times its own; the excess goes to the others by weight. That is one water level for all: in
    the order in which sources reach their limit, the first that stays below its limit sets it.
    """
    # One row per source, so ordering them takes one small task.
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", cyclic_weights(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    )
    limit = MAX_REPEATS * F.col("source_size") / F.col("weight")
    everything = Window.partitionBy()
    rest = Window.orderBy("limit", F.asc_nulls_last("source")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = Window.orderBy("limit", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    total, taken = F.sum("source_size").over(everything), F.coalesce(F.sum("source_size").over(full), F.lit(0))
    level = (total - MAX_REPEATS * taken) / F.sum("weight").over(rest)
    levels = ranked.withColumn("limit", limit).withColumn("level", level)
    held = F.min_by(F.when(F.col("level") <= F.col("limit"), F.col("level")), F.when(F.col("level") <= F.col("limit"), F.col("limit")))
    return levels.withColumn("common", held.over(everything)).select(
        "source",
        "source_size",
        F.least(MAX_REPEATS * F.col("source_size"), F.col("common") * F.col("weight")).cast("double").alias("target"),
    )


def _ends_in(groups: DataFrame, at: str) -> DataFrame:
    """Per source the group, in the order of ``at``, in which its ``budget`` of words ends.

    ``left`` is what remains of the budget before that group, ``words`` what the group holds.
    """
    before = F.sum("words").over(Window.partitionBy("source").orderBy(at)) - F.col("words")
    placed = groups.withColumn("left", F.col("budget") - before)
    return placed.where((F.col("left") >= 0) & (F.col("left") < F.col("words")))


def mix(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per row of ``docs``.

    ``taken`` counts words, repeats included: at most ``MAX_REPEATS`` times the size. The rows
    whose hash is the threshold itself (one document, or exact repeats) give the rest of the
    budget in proportion to their sizes. Null sources form one source, null texts have no words.
    """
    rows = materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("hash")),
        "sizes",
    )
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        materialize(source_targets(rows), "targets")
        .withColumn("copies", copies)
        .withColumn("budget", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
    )
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    budgets = targets.where("budget > 0").select("source", "budget")
    bucket = F.shiftright("hash", BUCKET_SHIFT)
    histogram = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    # Runs of 256 buckets come first, so that no source has more than 256 rows to put in order.
    run = F.shiftright("bucket", 8)
    runs = histogram.groupBy("source", run.alias("run")).agg(F.sum("words").alias("words"))
    last = _ends_in(
        runs.alias("h").join(budgets.alias("t"), same("h", "t")).select("h.*", "budget"), "run"
    ).select("source", "run", F.col("left").alias("budget"))
    coarse = _ends_in(
        histogram.alias("h").join(last.alias("t"), same("h", "t") & (run == F.col("t.run"))).select("h.*", "budget"),
        "bucket",
    ).select("source", "bucket", F.col("left").alias("budget"))
    within = rows.alias("r").join(coarse.alias("c"), same("r", "c") & (F.shiftright("r.hash", BUCKET_SHIFT) == F.col("c.bucket")))
    fine = _ends_in(
        within.groupBy("r.source", "budget", "hash").agg(F.sum("size").alias("words")), "hash"
    ).select("source", F.col("hash").alias("threshold"), "left", "words")
    plan = targets.alias("t").join(fine.alias("f"), same("t", "f"), "left").select("t.*", "threshold", "left", "words")
    extra = (
        F.when(F.col("hash") < F.col("threshold"), F.col("size"))
        .when(F.col("hash") == F.col("threshold"), F.floor(F.col("size") * F.col("left") / F.col("words")))
        # A budget that rounds up to the whole source has no threshold.
        .when(F.col("threshold").isNull() & (F.col("budget") > 0), F.col("size"))
        .otherwise(0)
    )
    part = F.pmod("hash", F.lit(PARTS))
    plans = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", part).alias("r").join(plans.alias("p"), same("r", "p") & F.expr("r.part = p.part")).select(
        "doc_id", "r.source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + extra).cast("long").alias("taken"), "hash",
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each row as often as it is taken, rounded to whole texts.

    Texts without words leave, as the mix takes none of their words.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    wanted = mix(docs).where("size > 0").groupBy("hash").agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    return (
        rows.join(wanted, "hash")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
