"""Operators on sources, pages and vectors against plain Python; all rows are made up."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fiscalflow.llm import components, mixing, neighbours, urls, warc


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    group = {n: n for pair in pairs for n in pair}
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert {r.node: r.root for r in found} == {n: group[n] for n in linked}
    assert len(found) == len(linked)


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(1, 90), draw.choice(["a", "b", None, "c"])) for i in range(600)]
    rows += [(1000 + i, "w", "tiny") for i in range(5)] + [rows[3], (None, "w w", "a"), (2000, None, "a"), (2001, "", "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    taken, target, own = defaultdict(int), {}, {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source], own[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - sum(own.values())) < 1e-6
    assert target["tiny"] == 15 and target["zero"] == 0
    free = [s for s in target if target[s] < 3 * own[s]]
    weight = dict(zip(["a", "b", "c", "tiny", "zero", None], [1, 2, 3, 1, 2, 3], strict=True))
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


PAGES = [
    (1, "http://a.net/", "<p>same</p>"),
    (2, "http://b.net/x y\r\nBad: header", "<p>same</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "http://c.net", "é" * 50_000),
    (None, "http://d.net", "<p>same</p>"),
]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for dictionary in (b"", b"<p>same</p> and more" * 40):
        rows = warc.read_records(warc.write_archives(pages, dictionary)).collect()
        assert len(rows) == len(PAGES) and not any(r.error for r in rows)
        found = {r.page_id: r for r in rows}
        for number, _, html in PAGES:
            payload = (html or "").encode()
            assert found[number].payload_bytes == len(payload)
            assert found[number].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if found[number].record_type == "response":
                assert bytes(found[number].payload) == payload
        assert (found[2].record_type, found[2].refers_to, found[4].refers_to) == ("revisit", 1, 3)


def test_damaged_archives_are_reported(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archive = max((bytes(r.content) for r in warc.write_archives(pages, b"").collect()), key=len)
    cut = spark.createDataFrame([("cut", archive[:-3]), ("none", None), ("text", b"plain")], "path string, content binary")
    assert {r.path for r in warc.read_records(cut).collect() if r.error} == {"cut", "text"}


def test_urls_take_the_longest_rule_and_else_the_links(spark):
    pages = [
        (0, "http://a.net/", '<a href="http://b.net/x">'),
        (1, "http://B.org/fr/", '<a href="http://a.net">'),
        (2, "https://c.net/q", '<a href="//d.com/de/">'),
        (3, "http://d.com/de/1?x", None),
        (4, "http://www.example.org/en/12", ""),
        (5, "http://notexample.org/en/12", ""),
        (6, None, "x"),
        (7, "no scheme", "x"),
    ]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    verdicts = {r.page_id: (r.rule, r.verdict) for r in found}
    assert verdicts == {
        0: (None, "allow"), 1: ("org/", "allow"), 2: (None, "block"), 3: ("com/de/", "block"),
        4: ("example.org/en/1", "block"), 5: ("org/", "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_trust_and_distrust_spread_until_they_settle(spark):
    hosts = [f"h{i}.net" for i in range(16)] + ["d.com", "good.org"]
    links = [(i, i + 1) for i in range(16)] + [(17, 14), (14, 13)]
    pages = [(a, f"http://{hosts[a]}/", f'<a href="http://{hosts[b]}/">') for a, b in links]
    pages.append((16, "http://d.com/de/", None))
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    forth, seeds = np.zeros((18, 18)), np.zeros((18, 2))
    for a, b in links:
        forth[a, b] = 1
    seeds[17, 0] = seeds[16, 1] = 1
    settled = []
    for arcs, seed in ((forth, seeds[:, 0]), (forth.T, seeds[:, 1])):
        share = arcs / np.maximum(arcs.sum(1, keepdims=True), 1)
        settled.append(np.linalg.solve(np.eye(18) - urls.DAMPING * share.T, (1 - urls.DAMPING) * seed))
    for r in found:
        np.testing.assert_allclose([r.trust, r.distrust], [settled[0][r.page_id], settled[1][r.page_id]], rtol=1e-3)
    assert {r.page_id for r in found if r.verdict == "block"} >= set(range(12))


def test_neighbours_reach_nine_tenths_of_the_nearest(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 32)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, []), (4040, [0.0] * 32), (4060, [float("nan")] * 32), (4080, [None] * 32), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for q, near in found.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(near))
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.limit(0), "true").count() == 0
    few = neighbours.nearest(table.where(F.col("vec_id") < 5), "vec_id = 0")
    assert few.count() == 4
