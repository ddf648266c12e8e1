"""Laws of the end-to-end jobs on the small tables."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from corridorkit.operators import corridor, roads
from corridorkit.plans import jobs
from corridorkit.plans.incremental import current_features, run_incremental
from corridorkit.session import new_run_dir
from corridorkit.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_incremental_second_run_finds_nothing(spark, small):
    state = new_run_dir(spark, "test_incremental")
    first = run_incremental(spark, small, state)
    full = jobs.corridor_features_frame(spark, small)
    pending = jobs.pending_scenes(spark, small).select("scene_id")
    expected = full.join(pending, "scene_id", "left_semi")
    assert sorted(first.collect()) == sorted(expected.collect())
    assert run_incremental(spark, small, state).count() == 0
    assert sorted(current_features(spark, state).collect()) == sorted(expected.collect())


def test_align_roads_ids_are_dense_per_scene(spark, small):
    aligned = jobs.align_roads(spark, small)
    per_scene = aligned.groupBy("scene_id").agg(
        F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.countDistinct("id").alias("k"),
    ).collect()
    assert per_scene
    for row in per_scene:
        assert row.lo == 0 and row.hi == row.n - 1 and row.k == row.n
    ordered = aligned.select("scene_id", "id", "feature_id").collect()
    for scene, rows in itertools.groupby(sorted(ordered, key=lambda r: (r.scene_id, r.id)), key=lambda r: r.scene_id):
        fids = [r.feature_id for r in rows]
        assert fids == sorted(fids)


def test_corridor_features_relations(spark, small):
    feats = jobs.corridor_features_frame(spark, small)
    sampled = jobs.sample_bands(spark, small)
    corridor_cells = jobs.buffer_road_cells(spark, small)
    assert feats.count() == feats.select("scene_id", "r", "c").distinct().count()
    assert feats.join(corridor_cells, ["scene_id", "r", "c"], "left_anti").count() == 0
    kept = sampled.where(" OR ".join(f"dn_{b} >= 7273" for b in ("b1", "b2", "b3", "b4", "b5", "b6", "b7")))
    assert kept.count() == feats.count()
    labels = {r.label for r in feats.select("label").distinct().collect()}
    assert labels <= {-1, 0, 1}


def test_buffer_of_road_cells_contains_them(spark, small):
    rc = jobs.road_cells(spark, small).select("scene_id", "r", "c")
    buf = jobs.buffer_road_cells(spark, small)
    assert rc.join(buf, ["scene_id", "r", "c"], "left_anti").count() == 0
    assert jobs.buffer_road_cells(spark, small, 0).exceptAll(rc).count() == 0


def test_road_edit_delta_is_empty_without_new_versions(spark, small):
    r = read_table(spark, small, "roads").where(F.col("version") == 1)
    s = read_table(spark, small, "scenes")
    assert corridor.road_edit_cell_delta(r, s).count() == 0


def test_upsert_is_idempotent(spark, small):
    table = new_run_dir(spark, "test_upsert")
    once = jobs.upsert_roads(spark, small, table).collect()
    twice = jobs.upsert_roads(spark, small, table).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))


def test_road_cells_on_real_roads_match_brute_force(spark, small):
    s = read_table(spark, small, "scenes")
    pairs = roads.road_scene_pairs(roads.usable_roads(read_table(spark, small, "roads")), s).collect()
    got = {(r.scene_id, r.r, r.c) for r in jobs.road_cells(spark, small).collect()}
    expected = set()
    for p in pairs:
        for part in p.parts:
            pts = [((q.x - p.x0) / p.dx, (q.y - p.y0) / p.dy) for q in part]
            for (u1, v1), (u2, v2) in zip(pts, pts[1:]):
                lo_c, hi_c = int(min(u1, u2) // 1), int(max(u1, u2) // 1)
                lo_r, hi_r = int(min(v1, v2) // 1), int(max(v1, v2) // 1)
                for r in range(max(lo_r, 0), min(hi_r, p.n_rows - 1) + 1):
                    for c in range(max(lo_c, 0), min(hi_c, p.n_cols - 1) + 1):
                        if _segment_meets_cell(u1, v1, u2, v2, r, c):
                            expected.add((p.scene_id, r, c))
    assert got == expected


def _segment_meets_cell(u1, v1, u2, v2, r, c) -> bool:
    t0, t1 = 0.0, 1.0
    du, dv = u2 - u1, v2 - v1
    for p, q in ((-du, u1 - c), (du, c + 1 - u1), (-dv, v1 - r), (dv, r + 1 - v1)):
        if p == 0:
            if q < 0:
                return False
        else:
            t = q / p
            t0, t1 = (max(t0, t), t1) if p < 0 else (t0, min(t1, t))
    if t0 > t1:
        return False
    return not ((u1 + t0 * du == c + 1 and u1 + t1 * du == c + 1) or (v1 + t0 * dv == r + 1 and v1 + t1 * dv == r + 1))
