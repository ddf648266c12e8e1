"""Operators that compare documents with each other, a benchmark or the whole corpus, against brute force."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corridorkit.llm import contexts, neighbours, scoring, simhash, templates, warc

DOCS = "doc_id long, text string"


def words(draw: random.Random, n: int) -> str:
    """Invented prose."""
    return " ".join("".join(draw.choices(["ra", "to", "mi", "lek", "su", "on"], k=draw.randint(1, 4))) for _ in range(n))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(1)
    texts = [words(draw, draw.randint(0, 60)) for _ in range(150)]
    texts += [t.replace("ra", "RA", 1) for t in texts[:30]] + [t + " end" for t in texts[30:80]] + ["copy of many"] * 60 + [None, "", " "]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    prints = {i: simhash.fingerprint(t or "") & (1 << 64) - 1 for i, t in rows}
    root = {i: i for i in prints}
    for _ in root:  # spread the smallest id until nothing changes
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == root:
            break
        root = new
    docs = spark.createDataFrame([*rows, rows[0]], DOCS)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash.one_of_each(docs).collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_also_with_other_parameters(spark):
    item = "Alice had 5 apples and gave 2 apples to Dora before walking 4.5 km home"
    docs = [
        (1, f"Some words first. {item}. And more."),
        (2, "Yesterday Bob had 7 apples and gave 3 apples to Carol before walking 12 km home."),
        (3, item.upper()),
        (4, "Bob had 7 apples and gave 7 apples to Bob before walking 12 km home"),  # one name and number for two
        (5, "They had apples and pears at home before walking"), (6, None), (7, ""), (1, f"Some words first. {item}. And more."),
    ]
    found = templates.benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item), (9, item), (8, None), (7, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 9), (2, 9), (3, 9)]
    left = templates.without_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [4, 5, 6, 7]


def test_benchmark_items_word_for_word(spark):
    items = [
        "What Is The Capital City Of France And Which River Flows Through It", "Which is larger: 3/4, 5/7, 11/13 or 17/19?",
        "Did Jane Austen, Emily Bronte, George Eliot or Mary Shelley write Frankenstein?", "Name the largest moon", "What is 3.5 + 4?",
    ]
    docs = [(n, f"Some words first. {text} And more.") for n, text in enumerate(items)] + [(n + 10, text.lower()) for n, text in enumerate(items)]
    docs += [(20, "Name the moon, the largest"), (21, "What is 2.5 + 4?"), (22, "1 1 1 1 1 1"), (23, None)]
    found = templates.benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*enumerate(items), (9, "?!")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share) for r in found.collect()) == [(n + m, n, 1.0) for m in (0, 10) for n in range(5)]


def test_benchmark_items_with_some_conflicting_values(spark):
    item = "The baker sells {} loaves each morning, keeps {} of them warm, gives {} to the poor, and has {} left by the {} bells of noon"
    values = [(40, 15, 12, 30, 9), (50, 25, 7, 35, 9), (50, 25, 7, 35, 7)]
    docs = [(n, item.format(*v)) for n, v in enumerate(values)] + [(4, "The baker sells 40 loaves each morning")]
    found = templates.benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item.format(40, 15, 12, 30, 12))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]
    pairs = "array(struct('5' item, '7' document), struct('2' item, '7' document), struct('3' item, '4' document))"
    assert [p["item"] for p in spark.range(1).select(templates.conflicts(F.expr(pairs))).first()[0]] == ["5", "2"]


def test_benchmark_items_after_long_rows_of_numbers(spark):
    item = "The mill ground 40 sacks of rye and sold 12 kg of flour before noon"
    docs = [(n, mark.join(["17"] * 50_000) + f" {item}") for n, mark in enumerate([",", ".", " ", "\n"])]
    found = templates.benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 3]


def test_scores_equal_one_tree_over_all_texts(spark):
    draw = random.Random(3)
    rows = [(i, words(draw, draw.randint(0, 40))) for i in range(120)] + [(200, None), (201, "É x\x0by"), (5, "again"), (None, "no id")]
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    got = scoring.document_scores(spark.createDataFrame(rows, DOCS), held).collect()
    lines = scoring.lines_of([t for _, t in rows])
    training = [x for x, (i, _) in zip(lines, rows) if i is None or i % 5 != 1]
    counts = Counter(w for x in training for w in [*x.split(), contexts.END])
    grams, seen = np.unique(contexts.grams_of(training)[0], return_counts=True)
    asked, sizes = contexts.grams_of(lines)
    value = np.zeros(len(asked))
    for bit in range(8):
        tree = contexts.Decisions(bit, 0)
        tree.count(grams, seen)
        tree.mix(np.zeros(len(tree.keys[0])), np.ones(len(tree.keys[0])))
        value += np.log10(tree.chance(asked, np.full(len(asked), 0.5)))
    scores = np.add.reduceat(value, np.cumsum(sizes) - sizes)
    total = sum(counts.values())
    base = [sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*x.split(), contexts.END]) for x in lines]
    key = lambda r: (str(r[0]), r[1])
    expected = sorted(((i, len(x.split()) + 1, b, s) for (i, _), x, b, s in zip(rows, lines, base, scores)), key=key)
    for r, e in zip(sorted(((r.doc_id, r.n_tokens, r.base_score, r.score) for r in got), key=key), expected, strict=True):
        assert r[:2] == e[:2] and np.allclose(r[2:], e[2:])
    assert {r.train_tokens for r in got} == {total}
    assert sorted(r.n_known for r in got) == sorted(sum(counts[w] > 0 for w in [*x.split(), contexts.END]) for x in lines)
    bits = sorted(-s / math.log10(2) / (len(x) + 1) for x, s in zip(lines, scores))
    assert np.allclose(sorted(r.bits_per_byte for r in got), bits)
    assert scoring.document_scores(spark.createDataFrame([], DOCS), held).count() == 0


def test_each_line_has_its_tokens_and_grams_and_one_end():
    lines = scoring.lines_of([None, "One  two\x0bone", "", "\t", "É", "abcdefgh"])
    assert scoring.tokens_of(lines).to_pylist() == [[*line.split(), contexts.END] for line in lines]
    grams, sizes = contexts.grams_of(lines)
    padded = [contexts.END * contexts.DEPTH + line + contexts.END for line in lines]
    expected = [p[at - contexts.DEPTH : at][::-1] + p[at : at + 1] for p in padded for at in range(contexts.DEPTH, len(p))]
    assert [int(g).to_bytes(contexts.DEPTH + 1) for g in grams] == expected
    assert sizes.tolist() == [len(line) + 1 for line in lines]


def test_chances_of_all_bytes_sum_to_one():
    grams, seen = np.unique(contexts.grams_of([b"abracadabra", b"abba"])[0], return_counts=True)
    context = contexts.grams_of([b"abrx"])[0][-2] >> np.uint64(8) << np.uint64(8)
    every = context | np.arange(256, dtype=np.uint64)
    product = np.ones(256)
    for bit in range(8):
        tree = contexts.Decisions(bit, 0)
        tree.count(grams, seen)
        tree.mix(np.zeros(len(tree.keys[0])), np.ones(len(tree.keys[0])))
        product *= tree.chance(every, np.full(256, 0.5))
    assert abs(product.sum() - 1) < 1e-9


def test_nearest_vectors_reach_recall(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3_000, 16)) + 3 * draw.normal(size=(20, 16))[draw.integers(20, size=3_000)]
    vectors[1_000:2_000] = vectors[7]  # one vector holds a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5_000, None), (5_050, [0.0] * 16), (5_100, [float("nan")] * 16), (5_150, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = neighbours.unit(vectors)
    found = Counter(r.query_id for r in got)
    assert set(found) == set(range(0, 3_000, 50)) and set(found.values()) == {5}
    hits = 0
    for q in found:
        near = np.lexsort((np.arange(3_000), -np.round(unit @ unit[q], 12)))
        true = [i for i in near.tolist() if i != q][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        hits += len({i for _, i, _ in own} & set(true))
        assert all(abs(s - unit[i] @ unit[q]) < 1e-9 for _, i, s in own)
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_visits_go_on_until_enough_vectors_are_seen():
    tree = neighbours.MeansTree(np.random.default_rng(2).normal(size=(6_000, 8)))
    leaves = list(tree.visits(np.ones(8)))
    held = dict.fromkeys(leaves, 500) | {leaves[0]: 1, leaves[1]: 2}
    assert list(tree.visited(np.ones(8), 1, held, 6)) == leaves[:3]
    assert list(tree.visited(np.ones(8), 4, held, 6)) == leaves[:4]
    assert list(tree.visited(np.ones(8), 1, held, 10**6)) == leaves


def test_queries_and_vectors_of_a_leaf_meet_once_in_bounded_parts(spark):
    routed = spark.range(900).selectExpr("id search", "array(double(id)) vector", "if(id < 880, 1L, 2L) leaf")
    indexed = spark.range(700).selectExpr("array(double(id)) vector", "array(id) ids", "if(id < 650, 1L, 2L) leaf")
    asking, members = neighbours.in_parts(routed, indexed, 100)
    key = ["leaf", "part", "query_part"]
    for side in (asking, members):
        assert side.groupBy(*key).count().agg(F.max("count")).first()[0] < 200
    pairs = asking.select("search", *key).join(members.select("ids", *key), key)
    assert pairs.count() == pairs.select("search", "ids").distinct().count() == 880 * 650 + 20 * 50


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/2", "<p>é</p>"), (2, "http://a/3\r\nX: y", "other"), (4, None, None), (5, "u", ""), (2, "http://a/3\r\nX: y", "other"), (6, "v", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, str(tmp_path / "a"), "2025-01-01T00:00:00Z", roll_bytes=400)
    read = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(manifest).collect())
    assert read == sorted([
        (1, "response", None, 9, "<p>é</p>".encode()), (2, "response", None, 5, b"other"), (2, "response", None, 5, b"other"),
        (3, "revisit", 1, 9, None), (4, "response", None, 0, b""), (5, "revisit", 4, 0, None), (6, "response", None, 300_000, b"z" * 300_000),
    ], key=lambda r: r[:2])
    again = warc.write_archives(pages, str(tmp_path / "b"), "2025-01-01T00:00:00Z", roll_bytes=400)
    files = lambda folder: {p.name: zlib.crc32(p.read_bytes()) for p in (tmp_path / folder).glob("*.gz")}
    assert files("a") == files("b") and len(files("a")) == manifest.count() == again.count() > 1
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "c"), "2025")).count() == 0


def test_archives_are_equal_however_pages_are_dealt(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LEAST_BYTES", 20_000)
    rows = [(n * n - 500 if n else None, f"http://a/{n}", f"<p>{n % 700}" + "text " * (n % 90)) for n in range(1_000)]
    one = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    made = {name: warc.write_archives(pages, str(tmp_path / name), "2025-01-01T00:00:00Z") for name, pages in {"a": one, "b": one.repartition(7, "html")}.items()}
    files = lambda folder: {p.name: p.read_bytes() for p in (tmp_path / folder).iterdir() if p.suffix == ".gz"}
    assert files("a") == files("b") and len(files("a")) > 5
    ranges = sorted((r.first_page if r.first_page is not None else -501, r.last_page, r.records) for r in made["a"].collect())
    assert all(last < first for (_, last, _), (first, _, _) in zip(ranges, ranges[1:])) and sum(r[2] for r in ranges) == 1_000
    read = {r.page_id: r for r in warc.read_archives(made["b"]).collect()}
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        original = first.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected = ("response", None, html.encode()) if original == page_id else ("revisit", original, None)
        assert (read[page_id].record_type, read[page_id].refers_to, read[page_id].payload) == expected and read[page_id].payload_digest == digest


def test_vectors_for_the_tree_are_drawn_alike_from_any_partitions(spark):
    groups = spark.range(20_000).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    draws = [{tuple(r.vector) for r in neighbours.drawn(g, 1_000).collect()} for g in (groups, groups.repartition(9))]
    assert draws[0] == draws[1] and 850 < len(draws[0]) < 1_150
    assert neighbours.drawn(groups, 20_000).count() == 20_000
