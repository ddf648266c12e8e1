"""Pixels dealt out by tiles, with rows made up for the test."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from corridorkit.operators import pixels
from tests.test_composite import SCENES

PIXELS = "scene_id string, band string, r int, c int, dn int, ingested_at timestamp"
EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 1, 2)


def dealt_by(df) -> list[list[str]]:
    """Columns that each shuffle of the plan deals rows out by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"([a-z_]+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)]


def tables(spark):
    rows = [(s, b, r, c, r + c, t) for s in ("one", "two") for b in ("B1", "B2") for r in (0, 63, 64, 150) for c in (0, 62, 63, 64, 199) for t in (EARLY, LATE)]
    rows += [("one", "B1", 64, 63, 9_000, LATE), ("one", "B1", 64, 63, 9_000, LATE), ("one", "B1", 0, 0, None, LATE)]
    grids = [(s, 32633, 0.0, 0.0, 30.0, -30.0, 0.0, 0.0, 200, 151) for s in ("one", "two")]
    return spark.createDataFrame(rows, PIXELS), spark.createDataFrame(grids, SCENES)


def test_pixels_of_cells_are_found_through_tile_masks(spark):
    delivered, _ = tables(spark)
    cells = spark.createDataFrame([("one", 63, 63), ("one", 64, 63), ("one", 64, 63), ("two", 150, 199), ("two", 1, 1)], "scene_id string, r int, c int")
    found = pixels.pixels_in(delivered, cells)
    assert sorted(set(found.select("scene_id", "r", "c").collect())) == [("one", 63, 63), ("one", 64, 63), ("two", 150, 199)]
    assert found.count() == delivered.join(cells, ["scene_id", "r", "c"], "left_semi").count()
    assert pixels.tile_masks(cells).count() == 4  # however many cells a tile holds


def test_delivery_report_shuffles_pixels_once(spark):
    report = pixels.pixel_delivery_report(tables(spark)[0])
    assert dealt_by(report) == [["scene_id", "band"], ["scene_id", "_tr", "_tc"]]
    assert {(r.scene_id, r.band): tuple(r)[2:] for r in report.collect()} == {
        ("one", "B1"): (43, 20, 1, 20, 1), ("one", "B2"): (40, 20, 0, 20, 0), ("two", "B1"): (40, 20, 0, 20, 0), ("two", "B2"): (40, 20, 0, 20, 0)
    }


def test_current_pixels_are_dealt_out_by_tile(spark):
    current = pixels.clean_pixels(*tables(spark))
    assert dealt_by(current)[0] == ["scene_id", "_tr", "_tc"]
    found = {tuple(r)[:4]: (r.dn, r.ingested_at, r.deliveries) for r in current.collect()}
    assert len(found) == 80 and found["one", "B1", 64, 63] == (9_000, LATE, 4) and found["one", "B1", 0, 0] == (0, LATE, 2)


def test_quantiles_sort_pixels_by_numbers(spark):
    # Two scenes and two bands of 100 made-up values each; every pixel also has an older delivery.
    scenes = spark.createDataFrame([("one", 10, 2000), ("two", 10, 2000)], "scene_id string, n_rows int, n_cols int")
    rows = spark.range(100).selectExpr("CAST(id % 10 AS INT) AS r", "CAST(id div 10 * 200 AS INT) AS c", "CAST(id AS INT) AS v")
    late = "explode(array(struct(0 AS dn, timestamp'2024-01-01' AS ingested_at), struct(base + v AS dn, timestamp'2024-02-01' AS ingested_at))) AS d"
    delivered = rows.selectExpr("*", "explode(array('one', 'two')) AS scene_id").selectExpr("*", "explode(array('B1', 'B10')) AS band")
    delivered = delivered.selectExpr("*", "IF(scene_id = 'one', 10000, 20000) AS base").selectExpr("scene_id", "band", "r", "c", late).select("scene_id", "band", "r", "c", "d.*")
    found = pixels.band_quantiles_approx(delivered, scenes)
    got = {(x.scene_id, x.band): (x.q01, x.q50, x.q99) for x in found.collect()}
    assert len(got) == 4
    for (scene, band), values in got.items():
        dns = [(10_000 if scene == "one" else 20_000) + v for v in (0, 49, 98)]
        assert values == pytest.approx([dn * 0.00341802 + 149 if band == "B10" else dn * 2.75e-5 - 0.2 for dn in dns])
    plan = found._jdf.queryExecution().sparkPlan().toString()
    keys = [line for line in plan.splitlines() if "max(struct(" in line]
    assert keys and not any("scene_id" in line or "band" in line for line in keys)
