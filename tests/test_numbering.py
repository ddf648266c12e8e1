"""Distributed numbering and prefix sums against single-machine results."""

from __future__ import annotations

import random

from corridorkit.operators.numbering import number_rows, prefix_sums


def test_number_rows_within_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.randint(0, 10_000)) for _ in range(500)]
    rows = list({(g, k): None for g, k in rows})
    df = spark.createDataFrame(rows, "g string, k int").repartition(7)
    got = {(r.g, r.k): r.id for r in number_rows(df, ["k"], groups=["g"]).collect()}
    for g in "abc":
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_prefix_sums(spark):
    rows = [(g, k, (k * 7) % 5) for g in ("x", "y") for k in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(5)
    got = {(r.g, r.k): r.before for r in prefix_sums(df, ["k"], "v", "before", groups=["g"]).collect()}
    for g in ("x", "y"):
        run = 0
        for k in range(300):
            assert got[(g, k)] == run
            run += (k * 7) % 5
