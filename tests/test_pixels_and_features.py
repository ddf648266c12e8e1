"""Calibration examples, delivery resolution and parsing of the delivered feature table."""

from __future__ import annotations

import datetime as dt

import pytest

from corridorkit.functions import calibration
from corridorkit.operators import pixels
from corridorkit.sources import feature_table


def test_calibration_examples(spark):
    df = spark.createDataFrame([(7272,), (7273,), (10000,), (0,), (None,)], "dn int")
    rows = df.select(
        calibration.reflectance(df.dn).alias("refl"), calibration.temperature(df.dn).alias("k")
    ).collect()
    assert rows[0].refl == 0.0
    assert rows[1].refl == pytest.approx(7.5e-6, abs=1e-12)
    assert rows[2].refl == pytest.approx(0.075) and rows[2].k == pytest.approx(183.1802)
    assert rows[3].k == pytest.approx(149.0)
    assert rows[4].refl is None


def test_latest_valid_delivery_wins_and_invalid_rows_are_quarantined(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    # made-up deliveries of one 2 x 2 scene
    scenes = spark.createDataFrame([("S", 2, 2)], "scene_id string, n_rows int, n_cols int")
    px = spark.createDataFrame(
        [
            ("S", "B1", 0, 0, 100, t1), ("S", "B1", 0, 0, 100, t1), ("S", "B1", 0, 0, 90, t2),
            ("S", "B1", 0, 0, 95, t2), ("S", "B1", 0, 1, 70000, t2), ("S", "B1", 0, 1, 5, t1),
            ("S", "B1", 1, 1, None, t2), ("S", "B1", 5, 0, 10, t1), ("X", "B1", 0, 0, 10, t1),
        ],
        "scene_id string, band string, r int, c int, dn int, ingested_at timestamp",
    )
    cur = {(r.r, r.c): (r.dn, r.deliveries) for r in pixels.clean_pixels(px, scenes).collect()}
    assert cur == {(0, 0): (95, 4), (0, 1): (5, 1)}
    reasons = sorted(r.reason for r in pixels.pixel_quarantine(px, scenes).collect())
    assert reasons == ["dn_null", "dn_range", "outside_grid", "unknown_scene"]


def test_feature_table_parsing(spark):
    cols = ["scene_id", "osm_rds_idx_x", "osm_rds_idx_y", "b1", "b2", "b3", "b4", "b5", "b6", "b7", "b10", "label"]
    good = ["0.1"] * 7 + ["300.5"]
    # made-up delivered rows: a repeat, odd label spellings, a NaN band, an empty band, a bad label
    raw = spark.createDataFrame(
        [
            ["S", "3", "7", *good, "1"], ["S", "3", "7", *good, "1"], ["S", "3", "7", *good, " 1.0"],
            ["S", "4", "7", *good, "-1.0"], ["S", "5", "7", *(["NaN"] + good[1:]), "0"],
            ["S", "6", "7", *([""] + good[1:]), "0"], ["S", "7", "7", *good, "2"], ["S", "x", "7", *good, "0"],
        ],
        cols,
    )
    typed = feature_table.load_feature_table(raw).collect()
    assert sorted((r.r, r.label) for r in typed) == [(3, 1), (4, -1)]
    reasons = sorted(r.reason for r in feature_table.feature_quarantine(raw).collect())
    assert reasons == ["band", "band", "cell", "label"]
