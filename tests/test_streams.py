"""Streaming jobs on tables that are folders of several files, with rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from corridorkit.plans import jobs
from corridorkit.session import new_run_dir
from tests.test_pairing import ROADS, SCENES, road

PIXELS = "scene_id string, band string, r int, c int, dn int, ingested_at timestamp"
EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 6, 1)


def folder_with(spark, **tables) -> str:
    """A folder of tables, each written as two files."""
    base = new_run_dir(spark, "tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return base


def test_scene_stream_reads_every_file_of_a_table(spark):
    grid = (32633, 500_000.0, 4_000_000.0, 30.0, -30.0, 0.0, 0.0, 3, 3)
    base = folder_with(
        spark, scenes=([("one", *grid), ("two", *grid)], SCENES), roads=([road(1, 32633, (500_001.0, 3_999_999.0), (500_002.0, 3_999_998.0))], ROADS),
        pixels=([(s, "B4", r, 1, 10_000, EARLY) for s in ("one", "two") for r in range(3)], PIXELS),
        zones=([], "feature_id long, epsg int, kind string, parts array<array<struct<x:double,y:double>>>, road int"),
    )
    state = new_run_dir(spark, "scene-stream")
    for _ in range(2):  # a restart repeats nothing
        found = jobs.stream_corridor_features(spark, base, state).collect()
        assert sorted((x.scene_id, x.r, x.c, x.label) for x in found) == [(s, r, 1, -1) for s in ("one", "two") for r in (0, 1)]


def test_pixel_stream_reads_every_file_of_a_table(spark):
    rows = [("one", "B1", 0, 0, 5, LATE), ("one", "B1", 0, 0, 9, EARLY), ("one", "B1", 0, 0, 70_000, LATE), ("one", "B1", 100, 0, 3, EARLY), ("two", "B1", 0, 0, None, LATE)]
    found = jobs.stream_pixel_ingest(spark, folder_with(spark, pixels=(rows, PIXELS))).collect()
    assert sorted(map(tuple, found)) == [("one", "B1", 0, 0, 5, LATE), ("one", "B1", 100, 0, 3, EARLY)]


def test_stage_stream_reads_every_file_of_a_table(spark):
    log = [(1, "one", "align", "done", EARLY, EARLY), (2, "one", "align", "failed", LATE, None), (3, "two", "align", "started", LATE, None)]
    schema = "run_id long, scene_id string, stage string, status string, started_at timestamp, finished_at timestamp"
    found = jobs.stream_stage_status(spark, folder_with(spark, stage_log=(log, schema))).collect()
    assert sorted(map(tuple, found)) == [("one", "align", 2, "failed", EARLY), ("two", "align", 1, "started", None)]
