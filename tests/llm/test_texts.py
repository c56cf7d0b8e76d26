"""Text operators against plain Python on small built rows; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscalflow.llm import bpe, language, ngrams, rules, sampling, simhash, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ledger string, f string"
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "same same same same same",
    "a b c a b c x\na b c\na b c",
    "Nul\x00 and sep\x1c arators\x85 　ideographic line",
    "it's <|endoftext|> we'll  \n\n see 12345 ### 漢字 😀",
    "z" * 3000,
    "long text " * 3000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", None, 0, "clash", "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, "s", None, None, None)], SCHEMA)


def plain_measures(text):
    found = WORD.findall(text or "")
    windows = list(zip(found, found[1:], found[2:], strict=False))
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[window] > 1 else set()
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


def test_rule_measurements_match_a_plain_count(odd):
    m = "ledger.m."
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = rules.rule_ledger(odd).select("text", *(m + n for n in names)).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        assert tuple(row)[1:] == plain_measures(row.text)


def test_ablation_counts_what_each_rule_removes(spark):
    good = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"word{i}#" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, marked), (3, "few"), (4, "# #")], "doc_id long, text string")
    found = {r.rule: (r.n_failed, r.n_only) for r in rules.ablation(rules.rule_ledger(docs), "v1").collect()}
    assert found["symbols"] == (2, 1)
    assert found["few_words"] == (2, 1)
    assert [r.doc_id for r in rules.keep_good(docs).collect()] == [1]


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = bpe.encode_documents(odd).join(odd.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert row.tokens == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_automaton_follows_merge_order_on_a_small_vocabulary():
    merges = [(b"a", b"b"), (b"a", b"a"), (b"ab", b"a"), (b"b", b"aa")]
    names = [bytes([b]) for b in range(256)] + [a + b for a, b in merges]
    automaton = bpe.TokenAutomaton({n: i for i, n in enumerate(names)}, merges, {})

    def merged(word):
        parts = [bytes([b]) for b in word]
        for a, b in merges:
            i = 0
            while i < len(parts) - 1:
                if parts[i] == a and parts[i + 1] == b:
                    parts[i : i + 2] = [a + b]
                i += 1
        return parts

    for number in range(2, 1 << 10):
        word = bin(number)[3:].replace("0", "a").replace("1", "b").encode()
        assert [names[t] for t in automaton.path(word)] == merged(word)


def test_digests_are_those_of_ids_and_text(odd):
    tokens = bpe.encode_documents(odd).select("decoded", bpe.decode(F.col("tokens"), bpe.load_shared(odd.sparkSession)).alias("again"))
    assert tokens.where("decoded = again").count() == odd.count()
    row = bpe.token_digests(odd.where("doc_id = 3")).first()
    assert row.decoded_sha256 == hashlib.sha256(b"one").hexdigest()


def test_covering_masks_catch_every_pair_within_the_distance():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(64):
            assert any(not mask & (1 << i | 1 << j) for mask in masks)


def test_near_duplicate_classes_match_all_pairs(spark, odd):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 9)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = simhash.near_duplicates(odd.select("doc_id", "text").union(more)).collect()
    assert len(rows) == len(ODD) + 2 + len(texts)
    prints = {r.f % 2**64 for r in rows}
    group = {f: f for f in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 2)
    least = {}
    for r in rows:
        if r.doc_id is not None:
            g = group[r.f % 2**64]
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    assert all(r.component_id == least.get(group[r.f % 2**64]) for r in rows)


def test_one_row_of_each_class_stays(spark, odd):
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    classes = simhash.near_duplicates(odd).select("root").distinct().count()
    assert kept.count() == classes
    assert simhash.keep_one_per_group(odd.limit(0)).count() == 0


def test_languages_are_told_apart_and_letterless_texts_are_unknown(spark):
    made = {"xx": "kra zok vik ", "yy": "lemo nalu sema "}
    rows = [(i, made[lang] * (5 + i % 60), lang) for i, lang in enumerate(["xx", "yy"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(docs)
    asked = spark.createDataFrame([(made["xx"] * 400,), (made["yy"],), (None,), ("12 34",), ("",)], "text string")
    found = asked.select("text", language.identify(F.col("text"), network).alias("x")).collect()
    assert [r.x.lang_pred for r in found] == ["xx", "yy", "und", "und", "und"]
    assert language.train_network(docs.limit(0)) is None


def test_rare_languages_are_learned_too(spark):
    # Made-up languages; the rare one has 1 in 4,000 texts.
    made = F.when(F.col("doc_id") % 4000 == 17, "zz").when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy")
    text = F.when(F.col("lang") == "zz", "gup woddi ").when(F.col("lang") == "xx", "kra zok vik ").otherwise("lemo nalu sema ")
    docs = spark.range(40_000).toDF("doc_id").withColumn("lang", made).withColumn("text", F.repeat(text, 20))
    network = language.train_network(docs)
    assert network.languages == ["xx", "yy", "zz"]
    asked = spark.createDataFrame([("gup woddi " * 20,), ("kra zok vik " * 20,)], "text string")
    found = asked.select(language.identify(F.col("text"), network).alias("x")).collect()
    assert [r.x.lang_pred for r in found] == ["zz", "xx"]


def test_samples_of_each_group_stay_within_their_size(spark):
    assert sampling.shares({"a": 5, "b": 1000, "c": 2000}, 105) == {"a": 5, "b": 50, "c": 50}
    rows = spark.range(9000).select("id", F.when(F.col("id") < 5, "a").when(F.col("id") % 3 == 0, "b").otherwise("c").alias("g"))
    alike = rows.select(F.lit(None).cast("long").alias("id"), "g")
    for table in (rows, alike):
        found = sampling.sample_of_each(table, "id", "g", 105).groupBy("g").count().collect()
        assert {r.g: r["count"] for r in found} == {"a": 5, "b": 50, "c": 50}
    assert sampling.sample_of_each(rows.limit(0), "id", "g", 105).count() == 0


def test_toxicity_learns_a_pair_that_neither_word_shows_alone(spark):
    words = ["rude", "group"]
    rows = []
    for i in range(1200):
        has = [w for b, w in enumerate(words) if i >> b & 1]
        rows.append((i, " ".join([*has, f"filler{i % 7}", "text"]), int(len(has) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train_machine(table.drop("toxic"), table.drop("text"))
    asked = spark.createDataFrame([("rude group",), ("rude text",), ("group text",), (None,), ("",)], "text string")
    scores = [r[0] for r in asked.select(toxicity.toxicity(F.col("text"), machine, spark)).collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.5


def test_bigram_model_is_a_distribution(spark, odd):
    texts = ["a b a b c", "a b", "c a", "b b b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngrams.train_ngrams(docs, 2)
    assert (model.tokens, model.vocabulary) == (17, 4)
    # "q" stands for all unknown words. The chances of all texts up to some length stay under one.
    every = [" ".join(t) for n in range(7) for t in product("abcq", repeat=n)]
    scored = ngrams.score_texts(spark.createDataFrame(list(enumerate(every)), docs.schema), model)
    assert 0.85 < scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] < 1
    scored = ngrams.score_texts(odd, model)
    assert scored.count() == odd.count()
    assert scored.where("doc_id = 0").first().n_tokens == 1
    assert ngrams.score_texts(docs, ngrams.train_ngrams(docs.limit(0), 2)).where("score <= 0").count() == 5


def test_words_whose_hashes_begin_alike_keep_their_own_counts(spark):
    half = F.shiftrightunsigned(F.xxhash64("word"), 32)
    made = spark.range(400_000).select(F.concat(F.lit("w"), "id").alias("word"))
    one, other = made.groupBy(half).agg(F.sort_array(F.collect_list("word")).alias("w")).where("size(w) > 1").first().w[:2]
    scores = []
    for a, b in (("left", "right"), (one, other)):
        texts = [f"{a} x", f"{a} x", f"{b} y", f"x {a}", f"y {a}", f"{b} {b}"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = ngrams.score_texts(docs, ngrams.train_ngrams(docs, 2)).orderBy("doc_id").collect()
        scores.append([r.score for r in found])
    assert scores[0] == pytest.approx(scores[1])


def plain_chances(texts, order):
    """Interpolated modified Kneser-Ney chance of a word after others, by dictionaries."""
    padded = [["<"] * (order - 1) + text.split() + [">"] for text in texts]
    counts = {order: Counter(tuple(t[i : i + order]) for t in padded for i in range(len(t) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    cuts = {n: ngrams.discounts([list(c.values()).count(k) for k in (1, 2, 3, 4)]) for n, c in counts.items()}
    follow = defaultdict(list)
    for c in counts.values():
        for gram, count in c.items():
            follow[gram[:-1]].append(count)

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / (len(counts[1]) + 1)
        after, cut = follow[gram[:-1]], cuts[len(gram)]
        if not after:
            return lower
        count = counts[len(gram)][gram]
        return (count - cut[min(count, 3)] + sum(cut[min(k, 3)] for k in after) * lower) / sum(after)

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_plain_model_of_the_same_order(spark, order):
    texts = ["a b c a b d", "b a c a b c", "c a b c", "d d a b", "a b c", "b c d a"]
    asked = [*texts, "a c b", "c a b d", "a q b c", "q", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngrams.train_ngrams(docs, order)
    found = ngrams.score_texts(spark.createDataFrame(list(enumerate(asked)), docs.schema), model).orderBy("doc_id").collect()
    chance = plain_chances(texts, order)
    for text, row in zip(asked, found, strict=True):
        padded = ["<"] * (order - 1) + text.split() + [">"]
        grams = [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]
        assert 10**row.score == pytest.approx(np.prod([chance(gram) for gram in grams]), rel=1e-6)


def test_default_model_tells_longer_word_orders_apart(spark):
    # Both texts have the same word pairs.
    texts = ["a b a c a", "a c a b a"]
    docs = spark.createDataFrame([(0, texts[0]), (1, texts[0]), (2, texts[0])], "doc_id long, text string")
    found = ngrams.score_texts(spark.createDataFrame(list(enumerate(texts)), docs.schema), ngrams.train_ngrams(docs))
    scores = {row.doc_id: row.score for row in found.collect()}
    assert scores[0] > scores[1] + 0.1


def test_a_column_named_like_the_ledger_is_kept(spark):
    text = " ".join(f"word{n}" for n in range(80)) + "."
    docs = spark.createDataFrame([(1, text, "own", "r")], "doc_id long, text string, ledger string, row string")
    assert [tuple(row) for row in rules.keep_good(docs).collect()] == [(1, text, "own", "r")]


def test_word_counts_above_32_bits_are_stored(tmp_path):
    hashes, counts = np.array([5 << 40, 9 << 40, 1 << 63], np.uint64), np.array([2**32 + 5, 1, 2**40], np.uint64)
    blocks = ngrams._blocks(hashes[None], counts, hashes, 1)
    arrays = ngrams.HashArrays(str(tmp_path), 1)
    for block in blocks:
        _, found, keys = ngrams._merged([block], 1, lambda rows: rows[0])
        arrays.save_words(block["shard"], keys, found)
        arrays.save_table("sums", block["shard"], keys, found[:, None])
    assert arrays.words(hashes, "counts")[1].tolist() == counts.tolist()
    assert arrays.find("sums", hashes, 1)[:, 0].tolist() == counts.tolist()


def test_hash_arrays_find_every_key_and_no_other(tmp_path):
    draw = np.random.default_rng(3)
    keys = np.unique(draw.integers(0, 1 << 64, 50_000, np.uint64, endpoint=False))
    values = np.stack([draw.integers(0, 9, len(keys)), draw.integers(0, 1 << 40, len(keys))], 1).astype(np.uint64)
    arrays = ngrams.HashArrays(str(tmp_path), 2)
    shards = keys >> np.uint64(62)
    # The second shard stays empty.
    for shard in (0, 2, 3):
        arrays.save_table("t", shard, keys[shards == shard], values[shards == shard])
    asked = draw.permutation(len(keys))
    assert (arrays.find("t", keys[asked], 2) == np.where(shards == 1, 0, values.T).T[asked]).all()
    assert not arrays.find("t", keys + np.uint64(1 << 20), 2).any()


def test_fast_pooling_equals_plain_pooling():
    network = language.ByteNetwork(["x", "y"])
    rows = language.windows("naïve text " * 90)
    assert np.allclose(network._fast_pooled(rows), network.pooled(rows)[0], atol=1e-5)
