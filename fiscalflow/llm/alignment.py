"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizations cover the same bytes. Where a token of each ends at the same byte, the text is cut
into groups, and the tokens of a group stand for one another. The groups are the connected components
of the graph that links overlapping tokens. They are found by pointer jumping: every token points to
the overlapping token that reaches farthest right, and following two pointers at once, again and again,
soon leads every token of a component to the same last token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiscalflow.llm.bpe import byte_symbols
from fiscalflow.session import materialize, read_table

#: How the byte-level vocabulary cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that the fast encoder's pattern search would overflow.
LONG_SPACE = re.compile(r"\s{100000}")
#: Texts that are aligned at once.
SLICE = 100

NOTHING = np.zeros(0, np.int64)

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, links array<long>"
)


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a sentence-piece model (B), with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, pieces: str):
        with open(byte_bpe, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_symbols()
        special = {token["content"] for token in spec["added_tokens"]}
        labels = {
            bytes(map(byte_of.__getitem__, label)): number
            for label, number in spec["model"]["vocab"].items()
            if label not in special
        }
        # Merges come in the order of their tokens' numbers, so the numbers are the merge ranks.
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=labels, special_tokens={})
        self.a_slow = Tokenizer.from_file(byte_bpe)
        self.a_slow.no_truncation()
        self.a_slow.no_padding()
        self.a_slow.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        self.a_bytes = [b""] * (max(labels.values(), default=0) + 1)
        for label, number in labels.items():
            self.a_bytes[number] = label
        self.b_bytes = [self._piece(number) for number in range(self.b.get_piece_size())]
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        numbers = [str(n) for n in range(max(len(self.a_bytes), len(self.b_bytes)))]
        #: Every token's number followed by what may stand after it: A tokens first, then B tokens.
        self.written = [
            number + end
            for count, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
            for end in ends
            for number in numbers[:count]
        ]

    def _piece(self, number: int) -> bytes:
        if self.b.is_byte(number):
            return bytes([int(self.b.id_to_piece(number)[3:5], 16)])
        return self.b.id_to_piece(number).replace("▁", " ").encode()

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The tokens of a text by A, with a space before it, and by B; none unless both keep its bytes."""
        if not text:
            return [], []
        spaced, b = " " + text, self.b.encode(text)
        # Byte-level tokens always spell the text; pieces may not.
        if b"".join(map(self.b_bytes.__getitem__, b)) != spaced.encode():
            return [], []
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return self.a_slow.encode(spaced, add_special_tokens=False).ids, b
        return self.a.encode_ordinary(spaced), b


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token, numbered from the left, from the bytes at which tokens end."""
    count = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    own = count + np.arange(len(b_ends))
    # Where tokens of both sides end together, the B token is the last one of its component.
    further = a_ends[over_b] > b_ends if count else np.zeros(0, bool)
    target = np.concatenate([count + over_a, np.where(further, over_b, own)])
    while True:
        doubled = target[target]
        if np.array_equal(doubled, target):
            break
        target = doubled
    number = np.cumsum(target[count:] == own) - 1
    last = target - count
    return number[last[:count]], number[last[count:]]


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def distinct_in_groups(groups: np.ndarray, tokens: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups, tokens and repeats, with the repeats of a token counted within each ``mixed`` group."""
    chosen = mixed[groups]
    if not chosen.any():
        return groups, tokens, np.ones(len(tokens), np.int64)
    keys, repeats = np.unique(groups[chosen] << 32 | tokens[chosen], return_counts=True)
    found = np.concatenate([groups[~chosen], keys >> 32])
    order = np.argsort(found, kind="stable")
    return (
        found[order],
        np.concatenate([tokens[~chosen], keys & 0xFFFFFFFF])[order],
        np.concatenate([np.ones((~chosen).sum(), np.int64), repeats])[order],
    )


def linked_pairs(
    a_groups: np.ndarray, a: np.ndarray, b_groups: np.ndarray, b: np.ndarray, text_of: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, distinct pairs ``a * width + b`` of each text, and how often each is linked there.

    A group with one token on one side has no more pairs than tokens. In groups with several on both
    sides repeated tokens are counted first, so a long group of few different tokens stays small.
    """
    count = len(text_of)
    mixed = (np.bincount(a_groups, minlength=count) > 1) & (np.bincount(b_groups, minlength=count) > 1)
    a_groups, a, a_times = distinct_in_groups(a_groups, a, mixed)
    b_groups, b, b_times = distinct_in_groups(b_groups, b, mixed)
    b_counts = np.bincount(b_groups, minlength=count)
    partners = b_counts[a_groups]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(_starts(partners) - _starts(b_counts)[a_groups], partners)
    pairs, times, texts = a[left] * width + b[right], a_times[left] * b_times[right], text_of[a_groups[left]]
    order = np.argsort(texts << 48 | pairs)
    pairs, times, texts = pairs[order], times[order], texts[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(texts, prepend=-1))
    return texts[new], pairs[new], np.add.reduceat(times, new) if len(new) else times


def align(shared: TokenizerPair, texts: list[str | None]) -> dict[str, list]:
    """Token, group and link counts, the digest of the groups and the linked pairs of each text."""
    found = [shared.tokens(text) for text in texts]
    n_a, n_b = (np.array([len(x[side]) for x in found], np.int64) for side in (0, 1))
    a, b = (np.concatenate([NOTHING, *(x[side] for x in found)]).astype(np.int64) for side in (0, 1))
    # Both sides cover the same bytes, so texts laid end to end never share a group.
    a_groups, b_groups = groups_of(np.cumsum(shared.a_sizes[a]), np.cumsum(shared.b_sizes[b]))
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    in_a, in_b = np.bincount(a_groups), np.bincount(b_groups)
    last_a, last_b = np.cumsum(in_a) - 1, np.cumsum(in_b) - 1
    text_of = text_of_a[last_a]

    size_a, size_b = len(shared.a_bytes), len(shared.b_bytes)
    codes = np.empty(len(a) + len(b), np.int64)
    a[last_a] += size_a
    b[last_b] += size_b
    codes[np.arange(len(a)) + _starts(in_b)[a_groups]] = a
    codes[np.arange(len(b)) + np.cumsum(in_a)[b_groups]] = b + 2 * size_a
    a[last_a] -= size_a
    b[last_b] -= size_b
    codes, ends = codes.tolist(), np.cumsum(n_a + n_b).tolist()
    digests = [
        hashlib.sha256("".join(map(shared.written.__getitem__, codes[start:end]))[:-1].encode()).hexdigest()
        if end > start
        else ""
        for start, end in zip([0, *ends], ends, strict=False)
    ]

    owner, pairs, times = linked_pairs(a_groups, a, b_groups, b, text_of, size_b)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    total = lambda weights: np.bincount(text_of, weights, len(texts)).astype(np.int64)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": total(np.ones(len(text_of))),
        "n_links": total(in_a * in_b),
        "groups_sha256": digests,
        "pairs": pa.ListArray.from_arrays(cuts, pairs),
        "links": pa.ListArray.from_arrays(cuts, times),
    }


def load_pair(spark: SparkSession, byte_bpe: str | None = None, pieces: str | None = None) -> Broadcast:
    """Both tokenizers, broadcast; their size depends on the vocabularies alone."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return spark.sparkContext.broadcast(
        TokenizerPair(
            byte_bpe or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model")
        )
    )


def aligned_texts(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """One row per row of ``docs``: counts, the digest of its groups, and its linked pairs."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows, ids, texts = batch.slice(start, SLICE).columns
                columns = {"row": rows, "doc_id": ids, **align(shared.value, texts.to_pylist())}
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """Per linked ``pair``: the ``texts`` that hold it, and whether no other pair of its A token has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    counts = materialize(counts, "pair_counts")
    a = F.expr(f"pair div {width}")
    most = counts.groupBy(a.alias("a")).agg(F.max("texts").alias("most"))
    return counts.join(most, a == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers line up in every text, and how common its links are.

    Returns, per row of ``docs``, its ``doc_id``, the tokens ``n_a`` and ``n_b``, the ``n_groups``,
    ``n_links`` (pairs of an A and a B token in one group), ``n_best`` (links whose pair of tokens is
    linked in as many texts as any pair of that A token), ``count_sum`` (over links, the texts that hold
    their pair) and ``groups_sha256``. Texts that are null, empty, or that a tokenizer changes have
    zeros and an empty digest. Repeated rows count, and are returned, as often as they occur.
    """
    shared = load_pair(docs.sparkSession, byte_bpe, pieces)
    aligned = materialize(aligned_texts(docs, shared), "aligned")
    counts = materialize(pair_counts(aligned, len(shared.value.b_bytes)), "linked_pairs")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.pairs", "x.links")
    sums = (
        links.join(counts, F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(F.sum(F.expr("if(best, links, 0)")).alias("n_best"), F.sum(F.expr("links * texts")).alias("count_sum"))
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def compare_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document's tokens."""
    return align_documents(read_table(spark, root, "documents"))
