"""Jaccard join, whitening and collocations against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corridorkit.llm import collocations, jaccard, whitening
from corridorkit.session import work_dir


def prose(draw: random.Random, n: int, syllables: tuple[str, ...] = ("ra", "to", "mi", "lek", "su", "on")) -> list[str]:
    """Invented prose."""
    return ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n)]


def edited(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def shingles(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(sets: dict[int, set[str]]) -> dict[int, int]:
    root = {i: i for i in sets}
    near = {i: [j for j in sets if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] for i in sets}
    while True:
        new = {i: min([root[i], *(root[j] for j in near[i])]) for i in sets}
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("group_sets", [4096, 7])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, group_sets):
    monkeypatch.setattr(jaccard, "GROUP_SETS", group_sets)
    draw = random.Random(3)
    line = prose(draw, 30)
    texts = [" ".join(prose(draw, draw.randint(0, 80)) + line * draw.randint(0, 1)) for _ in range(120)]
    for _ in range(5):  # groups of near copies, some linked only through others
        base = prose(draw, draw.choice([6, 20, 150, 400]))
        texts += [edited(draw, base, draw.randint(0, max(1, len(base) // 25))) for _ in range(40)]
    texts += ["one two three"] * 20 + ["one two", "ONE Two  three\n", None, "", " \t\n", "x", "x x x x x x", "x x x x", "a\x1cb \x85"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("set", F.lit("clash"))
    got = jaccard.similar_documents(docs).collect()
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    assert len(got) == len(texts) + 1
    root = components(sets)
    assert len(set(root.values())) < len(texts) - 100
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_documents_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "a b c d e"), (None, None), (7, "ab " * 400_000)], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {(None, 2, 5), (5, 2, 5), (None, 0, None), (7, 1, 7)}
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_write_less_than_the_texts_take(spark):
    draw = random.Random(8)
    words = prose(draw, 3_000)
    texts = [" ".join(draw.choices(words, k=2_000)) for _ in range(200)]

    def on_disk() -> int:
        return sum(f.stat().st_size for f in Path(work_dir(spark)).rglob("*.parquet") if f.is_file())

    before = on_disk()
    assert jaccard.similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).count() == len(texts)
    assert on_disk() - before < sum(map(len, texts))


def test_whitening_equals_a_dense_calculation(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5))).round(3)
    vectors[20:40] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (103, [float("-inf")] * 5), (3, rows[3][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").withColumn("n", F.lit("clash"))
    got = whitening.components_of(whitening.whiten(whitening.on_grid(table), 3)).collect()
    x = np.floor(64 * np.array([*vectors, vectors[3]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 3 * n and all(r.n == n and r.identity_error < 1e-9 for r in got)
    for r in got:
        v = x[-1] if r.vec_id == 3 else x[r.vec_id]
        k = -r.component
        assert r.deviation == sum(int(d) ** 2 for d in n * v - sums)
        assert np.isclose(abs(r.whitened), abs((v - sums / n) @ directions[:, k]) / np.sqrt(values[k]), atol=1e-8)
        assert np.isclose(r.explained, values[k] / values.sum())
    once = whitening.whiten(whitening.on_grid(table), 3, weigh_copies=False)
    assert once.count() == n and once.first().n == len({tuple(v) for v in x})


def test_whitening_without_variance_or_rows(spark):
    table = whitening.on_grid(spark.createDataFrame([(1, [0.5, 1.0])] * 3 + [(2, [1.0]), (3, [])], "vec_id long, embedding array<float>"))
    assert [(r.vec_id, r.deviation, r.whitened) for r in whitening.whiten(table).collect()] == [(1, 0, [])] * 3
    assert whitening.components_of(whitening.whiten(table.limit(0))).count() == 0
    far = whitening.on_grid(spark.createDataFrame([(1, [1e15]), (2, [-1e15])], "vec_id long, embedding array<double>"))
    assert [r.deviation for r in whitening.whiten(far).collect()] == [None, None]  # beyond 64 bits


def expected_collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j]: 0 for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (0, len(p)) and candidates[p] >= counts[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return found


def test_pairs_of_dense_and_sparse_tiles():
    draw = np.random.default_rng(6)
    ids = np.concatenate([draw.integers(1, 50, 60_000), draw.integers(1, 1 << 40, 3_000), draw.integers(1_020, 1_030, 60_000), collocations.beyond_ranks(draw.integers(1, 9, 99))])
    a, b = ids, draw.permutation(ids)
    found = [(int(x), int(y), int(n)) for part in collocations.counted(a, b) for x, y, n in zip(*part)]
    assert sorted(found) == sorted((x, y, n) for (x, y), n in Counter(zip(a.tolist(), b.tolist())).items())
    assert len(list(collocations.counted(a, b))) > 1  # some tiles are dense


@pytest.mark.parametrize("ranked", [1 << 22, 6])
def test_collocations_equal_plain_counting(spark, monkeypatch, ranked):
    monkeypatch.setattr(collocations, "RANKED", ranked)
    draw = random.Random(5)
    fixed = [prose(draw, k) for k in (2, 3, 5, 7)]
    docs = []
    for _ in range(300):
        words = [w for _ in range(12) for w in (draw.choice(fixed) if draw.random() < 0.4 else prose(draw, 3, ("Ra", "é", "漢")))]
        docs.append((draw.choice(["en", "fr", None, "und"]), "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\x0b", "\x1c"]) for w in words)))
    docs += [("de", None), ("de", ""), ("xx", "..."), docs[0], ("en", "to to to to to to " * 2_000)]
    table = spark.createDataFrame(docs, "lang string, text string").withColumn("n", F.lit("clash"))
    got = collocations.collocations(table, min_count=8, top=40).collect()
    assert len(got) > 60
    assert {tuple(r) for r in got} == expected_collocations(docs, 8, 40)
    assert collocations.collocations(table.limit(0)).count() == 0
