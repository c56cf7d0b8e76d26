"""Token alignment against a plain search for common token ends; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fiscalflow.llm import alignment

TEXTS = [
    "The quick brown fox isn't slow.", "a", " ", "  two  spaces\n\tand more ", "<|endoftext|> is text, <s> too",
    "", None, "the ▁ sign changes its bytes", "naïve café 中文字 ééé 🙂🙂", "ab" * 3000, "the fox", "the fox", "0x00 \x00 \x85 x",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")), pair


def plain_groups(text: str | None, tokenizers) -> list[tuple[list[int], list[int]]]:
    """Walk both tokenizations and cut where both end; none if a tokenizer changes the text."""
    a_tokenizer, b_tokenizer, pair = tokenizers
    if not text:
        return []
    whole = (" " + text).encode()
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    if b"".join(pair.b_bytes[x] for x in b) != whole or b"".join(pair.a_bytes[x] for x in a) != whole:
        return []
    ends = [list(accumulate(len(labels[x]) for x in found)) for labels, found in ((pair.a_bytes, a), (pair.b_bytes, b))]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([x for x, e in zip(found, side, strict=True) if start < e <= end] for found, side in zip((a, b), ends, strict=True)))
        start = end
    return groups


def test_alignment_matches_a_plain_walk(spark, tokenizers):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(None, "the fox", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, pairs int")
    groups = [plain_groups(row[1], tokenizers) for row in rows]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    texts = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in texts.items():
        most[a] = max(most.get(a, 0), n)
    want = []
    for row, found, pairs in zip(rows, groups, links, strict=True):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        want.append((
            row[0], sum(len(x) for x, _ in found), sum(len(x) for _, x in found), len(found), sum(pairs.values()),
            sum(n for pair, n in pairs.items() if texts[pair] == most[pair[0]]),
            sum(n * texts[pair] for pair, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    got = [tuple(row) for row in alignment.align_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert alignment.align_documents(docs.limit(0)).count() == 0


def test_pointers_find_long_groups():
    draw = random.Random(2)
    for _ in range(200):
        last = draw.randrange(1, 60)
        a, b = (np.array(sorted({*draw.sample(range(1, last + 1), draw.randrange(last)), last})) for _ in "ab")
        cuts = np.intersect1d(a, b)
        found = alignment.groups_of(a, b)
        assert [x.tolist() for x in found] == [np.searchsorted(cuts, x).tolist() for x in (a, b)]


def test_white_space_of_any_length_is_encoded(tokenizers):
    text = "a" + " " * 1_200_000 + "b"
    found = alignment.align(tokenizers[2], [text, "a b"])
    assert found["n_a"][0] > 1_000_000 and found["n_groups"][0] > 1
    assert found["n_groups"][1] == 2
