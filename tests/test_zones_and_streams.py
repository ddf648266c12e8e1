"""Zone burning on real zones against brute force, and streaming restarts."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from corridorkit.operators import zones
from corridorkit.operators.scenes import valid_grids
from corridorkit.plans import jobs
from corridorkit.session import new_run_dir
from corridorkit.sources.tables import read_table
from corridorkit.streaming import stage_status
from tests.test_jobs import _segment_meets_cell


def _inside(rings, u, v) -> bool:
    inside = False
    for ring in rings:
        for (u1, v1), (u2, v2) in zip(ring, ring[1:] + ring[:1]):
            if (v1 <= v) != (v2 <= v):
                if u1 + (v - v1) * (u2 - u1) / (v2 - v1) <= u:
                    inside = not inside
    return inside


def test_zone_labels_on_real_zones_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    s = read_table(spark, folder, "scenes")
    z = read_table(spark, folder, "zones").where(F.col("road").isNotNull()).collect()
    grids = valid_grids(s).collect()
    touch = {}
    for g in grids:
        for zone in z:
            if zone.epsg != g.epsg:
                continue
            rings = [[((p.x - g.x0) / g.dx, (p.y - g.y0) / g.dy) for p in ring] for ring in zone.parts]
            us = [u for ring in rings for u, _ in ring]
            vs = [v for ring in rings for _, v in ring]
            r_lo, r_hi = max(int(min(vs) // 1), 0), min(int(max(vs) // 1), g.n_rows - 1)
            c_lo, c_hi = max(int(min(us) // 1), 0), min(int(max(us) // 1), g.n_cols - 1)
            for r, c in itertools.product(range(r_lo, r_hi + 1), range(c_lo, c_hi + 1)):
                hit = _inside(rings, c + 0.5, r + 0.5) or any(
                    _segment_meets_cell(u1, v1, u2, v2, r, c)
                    for ring in rings for (u1, v1), (u2, v2) in zip(ring, ring[1:])
                )
                if hit:
                    key = (g.scene_id, r, c)
                    touch[key] = max(touch.get(key, (-1, None)), (zone.feature_id, zone.road))
    got = {(r.scene_id, r.r, r.c): (r.feature_id, r.label) for r in zones.zone_label_cells(
        read_table(spark, folder, "zones"), s).collect()}
    assert got == touch


def test_stage_board_restart_does_not_double_count(spark, data_root):
    folder = f"{data_root}/sf0.01"
    state = new_run_dir(spark, "test_board")
    first = sorted(stage_status.run_board(spark, folder, state, "stage_log.parquet").collect())
    again = sorted(stage_status.run_board(spark, folder, state, "stage_log.parquet").collect())
    batch = sorted(jobs.stages.stage_status_board(read_table(spark, folder, "stage_log")).collect())
    assert first == again == batch


def test_pixel_stream_restart_keeps_current_values(spark, data_root):
    from corridorkit.streaming import pixel_ingest

    folder = f"{data_root}/sf0.001"
    state = new_run_dir(spark, "test_pixels")
    pixel_ingest.ingest(spark, folder, state, "pixels.parquet")
    first = pixel_ingest.current_pixels(spark, state).count()
    pixel_ingest.ingest(spark, folder, state, "pixels.parquet")
    assert pixel_ingest.current_pixels(spark, state).count() == first
    assert spark.read.parquet(f"{state}/changes").select("batch").distinct().count() == 1
