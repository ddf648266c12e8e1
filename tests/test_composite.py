"""The cloud-free composite on scenes made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from corridorkit.operators.composite import composite_clear_pixels

SCENES = "scene_id string, epsg int, x0 double, y0 double, dx double, dy double, rot_x double, rot_y double, n_cols int, n_rows int"


def test_clear_looks_at_the_same_ground_are_merged(spark):
    grid = (300.0, 600.0, 30.0, -30.0, 0.0, 0.0, 2, 1)
    scenes = [
        ("one", 32633, *grid), ("two", 32633, *grid), ("cloudy", 32633, *grid), ("zone", 32634, *grid), ("turned", 32633, *grid[:4], 0.1, *grid[5:]),
        ("shifted", 32633, 280.0, *grid[1:]),  # its second cell has its centre in the first square of the others
    ]
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    pixels = [(s, "B4", 0, 0, dn, early) for s, dn in (("one", 10_000), ("two", 20_000), ("cloudy", 60_000), ("zone", 30_000), ("turned", 9_000))]
    pixels += [
        ("shifted", "B4", 0, 1, 12_000, early), ("two", "B10", 0, 0, 100, early), ("one", "B4", 0, 1, 7_272, early),
        ("cloudy", "QA_PIXEL", 0, 0, 8, late), ("cloudy", "QA_PIXEL", 0, 0, 64, early),  # the later value counts: cloud
        ("one", "QA_PIXEL", 0, 0, 64, late), ("one", "QA_PIXEL", 0, 0, 1, early),  # and here: clear
    ]
    tables = spark.createDataFrame(pixels, "scene_id string, band string, r int, c int, dn int, ingested_at timestamp"), spark.createDataFrame(scenes, SCENES)
    found = {(r.epsg, r.gx, r.gy): r for r in composite_clear_pixels(*tables).collect()}
    assert set(found) == {(32633, 10, 19), (32634, 10, 19)}
    merged = found[32633, 10, 19]
    assert (merged.n_obs, merged.n_scenes, merged.b1) == (3, 3, None)
    assert merged.b4 == pytest.approx(12_000 * 2.75e-5 - 0.2) and merged.b10 == pytest.approx(100 * 0.00341802 + 149)
    assert composite_clear_pixels(tables[0].limit(0), tables[1]).count() == 0
