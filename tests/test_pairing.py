"""Road and scene pairs against a check of all pairs, and jobs on empty or one-sided input."""

from __future__ import annotations

from pyspark.sql import functions as F

from corridorkit.operators import classify, corridor, roads, scenes
from corridorkit.operators.metrics import roc_auc
from corridorkit.plans import jobs
from corridorkit.plans.incremental import current_features, run_incremental
from corridorkit.sources.band_catalog import band_catalog
from corridorkit.sources.feature_table import feature_quarantine, load_feature_table

SCENES = "scene_id string, epsg int, x0 double, y0 double, dx double, dy double, rot_x double, rot_y double, n_cols int, n_rows int"
ROADS = "feature_id long, version int, kind string, epsg int, parts array<array<struct<x:double,y:double>>>, highway string, name string, edited_at timestamp"


def road(i: int, epsg: int, *points: tuple[float, float]) -> tuple:
    return (i, 1, "LineString", epsg, [list(points)], None, None, None)


def test_pairs_across_180_degrees_and_along_long_roads(spark):
    grids = spark.createDataFrame([
        ("east", 32660, 780_000.0, 1_100_000.0, 30.0, -30.0, 0.0, 0.0, 2_000, 2_000),  # reaches past 180 degrees
        ("corner", 32633, 500_000.0, 5_500_000.0, 30.0, -30.0, 0.0, 0.0, 100, 100),
    ], SCENES)
    lines = spark.createDataFrame([
        road(1, 4326, (-179.98, 9.8), (-179.97, 9.81)),  # beyond 180 degrees, inside the scene
        road(2, 32633, (500_500.0, 5_499_000.0), (500_500.0, 5_666_000.0)),  # 167 km due north
        road(3, 4326, (500_500.0, 5_499_000.0), (503_500.0, 5_501_000.0)),  # metres given as degrees
        road(4, 4326, (40.0, 10.0), (40.1, 10.1)),
    ], ROADS)
    pairs = roads.road_scene_pairs(roads.usable_roads(lines), grids)
    assert sorted((r.scene_id, r.feature_id) for r in pairs.collect() if r.feature_id != 3) == [("corner", 2), ("east", 1)]
    assert pairs.where("feature_id = 3").count() <= 2
    assert {1, 2} & {r.feature_id for r in roads.orphan_roads(lines, grids).collect()} == set()
    assert roads.road_scene_pairs(roads.usable_roads(lines), grids.limit(0)).count() == 0


def test_pairs_equal_all_pairs_on_tables(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    use = roads.usable_roads(table("roads"))
    got = {(r.scene_id, r.feature_id) for r in roads.road_scene_pairs(use, table("scenes")).select("scene_id", "feature_id").collect()}
    expected = set()
    grids = scenes.valid_grids(table("scenes")).select("epsg", "scene_id", *scenes.extent_columns()).collect()
    for epsg in {g.epsg for g in grids}:
        moved = use.select("feature_id", F.flatten(roads.crs.transform_parts("parts", "epsg", str(epsg))).alias("p"))
        low, high = (lambda c: F.array_min(F.transform("p", lambda v: v[c]))), (lambda c: F.array_max(F.transform("p", lambda v: v[c])))
        for r in moved.select("feature_id", low("x"), low("y"), high("x"), high("y")).collect():
            expected |= {(g.scene_id, r[0]) for g in grids if g.epsg == epsg and r[1] <= g.xmax and r[3] >= g.xmin and r[2] <= g.ymax and r[4] >= g.ymin}
    assert got == expected and got


def test_jobs_without_roads(spark, data_root, tmp_path):
    for name in ("scenes", "pixels", "zones", "stage_log"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/roads.parquet").limit(0).write.parquet(f"{tmp_path}/roads.parquet")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    assert jobs.corridor_features(spark, str(tmp_path)).count() == 0
    assert jobs.align_roads(spark, str(tmp_path)).count() == 0
    assert run_incremental(spark, str(tmp_path), f"{tmp_path}/state").count() == 0
    assert current_features(spark, f"{tmp_path}/state").count() == 0
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_a_model_that_saw_one_class_scores_zero(spark):
    bands = ", ".join(f"{b} double" for b in classify.FEATURES)
    rows = spark.createDataFrame([("s", i, i, *[0.1 * i] * 8, 0) for i in range(6)], f"scene_id string, r int, c int, {bands}, label int")
    for model in classify.fit_models(rows).values():
        assert {r.p1 for r in classify.score(model, rows).collect()} == {0.0}


def test_text_details_of_delivered_files(spark):
    listing = spark.createDataFrame([("a/s/s_SR_B4.TIF",), ("a/s/s_SR_B5.TIF\n",), ("a/s/s_SR_b6.TIF",), ("a/s/s_SR_B7.tif",)], "path string")
    assert {r.band for r in band_catalog(listing).collect()} == {"B4", "B7"}
    columns = ["scene_id", "osm_rds_idx_x", "osm_rds_idx_y", *classify.FEATURES, "label"]
    raw = spark.createDataFrame([("s", "1\t", " 2", *["0.5"] * 8, "\t1"), ("s", "1", "2", "bad", *["0.5"] * 7, "1")], ", ".join(f"{c} string" for c in columns))
    assert [(r.r, r.c, r.label) for r in load_feature_table(raw).collect()] == [(1, 2, 1)]
    assert [(r.b1, r.reason) for r in feature_quarantine(raw).collect()] == [("bad", "band")]


def test_area_under_the_curve_of_a_known_case(spark):
    rows = spark.createDataFrame([("m", 0.1, 0), ("m", 0.4, 1), ("m", 0.4, 0), ("m", 0.9, 1)], "model string, score double, label int")
    assert roc_auc(rows, ["model"]).first().auc == (2 + 1.5) / 4


def test_scenes_with_oblong_cells_keep_their_roads(spark):
    grids = spark.createDataFrame([("wide", 32633, 500_010.0, 4_000_020.0, 30.0, -15.0, 0.0, 0.0, 10, 10)], SCENES)
    lines = spark.createDataFrame([road(1, 32633, (500_055.0, 4_000_015.0), (500_055.0, 3_999_985.0))], ROADS)
    assert sorted((r.r, r.c) for r in corridor.road_cells(lines, grids).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert [r.reason for r in scenes.validate_scenes(grids).collect()] == ["cell"]
