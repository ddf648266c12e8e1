"""From delivered band images and Shapefiles to the feature table as CSV, and to road layers that fit each scene.

The state of one folder of feature tables: ``csv/run=<id>/scene_id=<scene>/`` holds the tables, ``finished/`` lists the scenes of
each run that ended well. A scene counts as done once it is listed, so a run that broke off is repeated for
the scenes it had begun and leaves those of earlier runs alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.operators import corridor, roads
from corridorkit.operators.numbering import number_rows
from corridorkit.operators.roads import LINE_KINDS
from corridorkit.operators.scenes import valid_grids
from corridorkit.session import bounded_broadcast, path_exists, written
from corridorkit.sources import band_images, shapefile_writer, shapefiles

CSV_COLUMNS = {"osm_rds_idx_x": "r", "osm_rds_idx_y": "c"} | {b: b for b in (*corridor.FEATURE_COLUMNS, "label")}
CSV_SCHEMA = "osm_rds_idx_x int, osm_rds_idx_y int, " + ", ".join(f"{b} double" for b in corridor.FEATURE_COLUMNS) + ", label int, run string, scene_id string"


def delivered_roads(features: DataFrame) -> DataFrame:
    """Line features in the form of the road table, each a road of its own."""
    lines = number_rows(features.where(F.col("kind").isin(*LINE_KINDS)), ["layer", "record"], name="feature_id")
    return lines.select(
        "feature_id", F.lit(1).alias("version"), "kind", "epsg", "parts", F.col("attributes")["highway"].alias("highway"),
        F.col("attributes")["name"].alias("name"), F.lit(None).cast("timestamp").alias("edited_at"),
    )


def delivered_zones(features: DataFrame) -> DataFrame:
    """Polygon features in the form of the zone table, numbered by layer and their own id: on a cell the last one wins."""
    own = F.coalesce(F.col("attributes")["id"].try_cast("double"), F.col("record").cast("double"))
    polygons = features.where(F.col("kind").isin("Polygon", "MultiPolygon")).withColumn("own_id", own)
    return number_rows(polygons, ["layer", "own_id", "record"], name="feature_id").select(
        "feature_id", "epsg", "kind", "parts", F.col("attributes")["road"].try_cast("double").cast("int").alias("road")
    )


def delivered_scenes(grids: DataFrame) -> DataFrame:
    """Accepted grids in the form of the scene table."""
    north_up = F.lit(0.0)
    return grids.where("ok").select("scene_id", "epsg", "x0", "y0", "dx", "dy", north_up.alias("rot_x"), north_up.alias("rot_y"), "n_cols", "n_rows")


def delivered_features(images: DataFrame, vectors: DataFrame, scenes: DataFrame) -> DataFrame:
    """Corridor features of ``scenes`` from their band images and all delivered roads and zones."""
    folder = F.element_at(F.split("path", "/"), -2)
    of_scenes = images.withColumn("scene_id", folder).join(bounded_broadcast(scenes.select("scene_id")), "scene_id", "left_semi")
    runs, _ = band_images.whole_images(written(band_images.read_band_images(of_scenes), "image-rows"))
    pixels = band_images.as_pixels(runs, F.timestamp_seconds(F.lit(0)))
    features = written(shapefiles.read_shapefiles(vectors), "vector-features")
    return corridor.corridor_features(scenes, pixels, delivered_roads(features), delivered_zones(features))


def export_feature_csv(images: DataFrame, vectors: DataFrame, out: str) -> DataFrame:
    """Write the feature table of each scene that has none yet as CSV with a header; return all of them as read back.

    Scenes whose band images disagree on the grid, or have none that can be read, are listed with the reason in ``rejected/``.
    """
    spark, run = images.sparkSession, uuid.uuid4().hex
    grids = written(band_images.read_grids(images), "grids")
    grids.where("NOT ok").select("scene_id", "n_images", "reason").write.parquet(f"{out}/rejected/run={run}")
    scenes = delivered_scenes(grids)
    if path_exists(spark, f"{out}/finished"):
        scenes = scenes.join(spark.read.parquet(f"{out}/finished"), "scene_id", "left_anti")
    scenes = written(scenes, "pending-scenes")
    if not scenes.isEmpty():
        rows = delivered_features(images, vectors, scenes).select("scene_id", *[F.col(c).alias(name) for name, c in CSV_COLUMNS.items()])
        rows.hint("rebalance", "scene_id").write.partitionBy("scene_id").option("header", True).csv(f"{out}/csv/run={run}")
        scenes.select("scene_id", F.lit(run).alias("run")).write.mode("append").parquet(f"{out}/finished")
    if not path_exists(spark, f"{out}/finished"):
        return spark.createDataFrame([], CSV_SCHEMA).select("scene_id", *CSV_COLUMNS)
    finished = spark.read.parquet(f"{out}/finished")
    table = spark.read.schema(CSV_SCHEMA).option("header", True).csv(f"{out}/csv")
    return table.join(bounded_broadcast(finished), ["scene_id", "run"], "left_semi").select("scene_id", *CSV_COLUMNS)


def export_aligned_roads(images: DataFrame, vectors: DataFrame, out: str) -> DataFrame:
    """Write the delivered roads that reach a scene as a Shapefile in the scene's CRS; return all of them as read back.

    Scenes below ``out`` whose Shapefile is whole are skipped, so a run that broke off is continued. Scenes and road
    layers that can't be used are listed with the reason in ``rejected_scenes/`` and ``rejected_layers/``.
    """
    spark, run, folder = images.sparkSession, uuid.uuid4().hex, f"{out}/layers"
    grids = written(band_images.read_grids(images), "grids")
    grids.where("NOT ok").select("scene_id", "n_images", "reason").write.parquet(f"{out}/rejected_scenes/run={run}")
    shapefiles.unusable_line_layers(vectors).write.parquet(f"{out}/rejected_layers/run={run}")
    finished = shapefile_writer.finished_layers(spark, folder).withColumnRenamed("layer", "scene_id")
    scenes = written(delivered_scenes(grids).join(finished, "scene_id", "left_anti"), "pending-scenes")
    if not scenes.isEmpty():
        features = written(shapefiles.read_shapefiles(vectors), "vector-features")
        lines = roads.align_roads(delivered_roads(features), scenes).withColumnRenamed("scene_id", "layer")
        layers = valid_grids(scenes).select(F.col("scene_id").alias("layer"), "epsg")
        shapefile_writer.write_line_layers(lines, layers, folder).write.parquet(f"{out}/written/run={run}")
    back = shapefiles.read_shapefiles(shapefile_writer.layer_files(spark, folder))
    return back.select(F.col("layer").alias("scene_id"), F.col("attributes")["id"].cast("int").alias("id"), "epsg", "parts")
