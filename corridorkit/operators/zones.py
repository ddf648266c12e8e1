"""Training zones: validation, drawn area, and burning the road label into grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions import crs
from corridorkit.functions.geometry import bbox, box_of, ring_area
from corridorkit.operators.rasterize import polygon_cells
from corridorkit.operators.scenes import extent_columns, valid_grids
from corridorkit.operators.spatial import bbox_pairs
from corridorkit.session import bounded_broadcast, spread

CELL_KEY = ["scene_id", "r", "c"]

# Bucket size in map units (metres for UTM) for pairing zones with scene extents.
EXTENT_BUCKET = 100_000.0


def _zone_scene_matches(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """(feature_id, scene_id) where the zone's box meets an extent of a same-CRS scene."""
    z = zones.select("feature_id", "epsg", box_of(F.col("parts"), "_bb")).select(
        "feature_id", "epsg", *bbox("_bb", "l_")
    )
    s = scenes.select("scene_id", "epsg", *extent_columns("r_"))
    return bbox_pairs(z, s, ["epsg"], EXTENT_BUCKET).select("feature_id", "scene_id")


def validate_zones(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per zone: usable or not, the first failing check, and how many scenes it meets.

    Checks in order: label (road is null), crs (no scene shares its EPSG), extent (its box
    meets no extent of a scene with that EPSG; touching counts).
    """
    n_scenes = _zone_scene_matches(zones, scenes).groupBy("feature_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_scenes")
    )
    crs_known = scenes.select("epsg").distinct().withColumn("_crs_known", F.lit(True))
    joined = (
        zones.select("feature_id", "epsg", "road")
        .join(bounded_broadcast(crs_known), "epsg", "left")
        .join(n_scenes, "feature_id", "left")
        .withColumn("n_scenes", F.coalesce("n_scenes", F.lit(0)))
    )
    reason = (
        F.when(F.col("road").isNull(), "label")
        .when(F.col("_crs_known").isNull(), "crs")
        .when(F.col("n_scenes") == 0, "extent")
    )
    return joined.select("feature_id", reason.isNull().alias("ok"), reason.alias("reason"), "n_scenes")


def zone_area_by_label(zones: DataFrame) -> DataFrame:
    """Drawn area per UTM CRS and label, holes subtracted from polygons."""
    z = zones.where(F.col("road").isNotNull() & crs.is_utm(F.col("epsg")))
    areas = F.transform("parts", lambda ring: ring_area(ring))
    total = F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)
    first = F.coalesce(F.element_at(areas, 1), F.lit(0.0))
    area = F.when(F.col("kind") == "Polygon", first - (total - first)).otherwise(total)
    return z.groupBy("epsg", F.col("road").alias("label")).agg(
        F.count(F.lit(1)).alias("n_zones"), F.sum(area).alias("area_m2")
    )


def zone_touch_cells(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """Every (scene, zone, cell) where a labelled zone touches a cell of a usable scene.

    Zones are matched to scenes in their own CRS (no reprojection) through a bucketed box
    join, then rasterized: boundary cells plus cells whose centre is inside.
    """
    grids = valid_grids(scenes)
    # Spread by zone: rasterizing is costly per row and zone rows are light in bytes.
    labelled = spread(zones.where(F.col("road").isNotNull()), "feature_id")
    z = labelled.select("feature_id", "epsg", box_of(F.col("parts"), "_bb")).select(
        "feature_id", "epsg", *bbox("_bb", "l_")
    )
    s = grids.select("scene_id", "epsg", *extent_columns("r_"))
    pairs = bbox_pairs(z, s, ["epsg"], EXTENT_BUCKET).select("feature_id", "scene_id")
    geo = (
        pairs.join(labelled.select("feature_id", "road", "parts"), "feature_id")
        .join(bounded_broadcast(grids.drop("epsg")), "scene_id")
    )
    return polygon_cells(geo, ["scene_id", "feature_id", "road"])


def zone_label_cells(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """The road label burned into each touched cell; the largest feature_id wins."""
    touch = zone_touch_cells(zones, scenes)
    win = F.max(F.struct("feature_id", "road"))
    return touch.groupBy(*CELL_KEY).agg(win.alias("_w")).select(
        *CELL_KEY, F.col("_w.road").alias("label"), F.col("_w.feature_id").alias("feature_id")
    )


def zone_cell_counts(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per (scene, zone): cells touched and cells kept after later zones overwrite it."""
    touch = zone_touch_cells(zones, scenes)
    touched = touch.groupBy("scene_id", "feature_id", "road").agg(F.count(F.lit(1)).alias("touched"))
    winners = touch.groupBy(*CELL_KEY).agg(F.max("feature_id").alias("feature_id"))
    won = winners.groupBy("scene_id", "feature_id").agg(F.count(F.lit(1)).alias("won"))
    return touched.join(won, ["scene_id", "feature_id"], "left").select(
        "scene_id", "feature_id", "road", "touched", F.coalesce("won", F.lit(0)).cast("long").alias("won")
    )


def zone_conflict_cells(zones: DataFrame, scenes: DataFrame) -> DataFrame:
    """Cells touched by zones that disagree on the label, with the winning label."""
    touch = zone_touch_cells(zones, scenes)
    agg = touch.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.min("road").alias("_lo"),
        F.max("road").alias("_hi"),
        F.max(F.struct("feature_id", "road"))["road"].alias("label"),
    )
    return agg.where(F.col("_lo") != F.col("_hi")).select(*CELL_KEY, "n_zones", "label")


def attach_labels(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each cell's burned label, or -1 where no zone touches it."""
    return cells.join(labels.select(*CELL_KEY, "label"), CELL_KEY, "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(-1)).cast("int")
    )
