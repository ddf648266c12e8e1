"""Scene grids: validation, extents, footprints, overlaps and delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions import crs
from corridorkit.operators.spatial import bbox_pairs

GRID_COLUMNS = ("scene_id", "epsg", "x0", "y0", "dx", "dy", "n_cols", "n_rows")


def scene_reason() -> F.Column:
    """First failing check of a scene grid, or null when the grid is usable.

    Order: rotation, crs (not a WGS 84 UTM zone), cell (dx > 0, dy < 0, dx = -dy),
    size (at least one row and one column).
    """
    rot = (F.col("rot_x") != 0) | (F.col("rot_y") != 0)
    bad_crs = ~crs.is_utm(F.col("epsg"))
    bad_cell = ~((F.col("dx") > 0) & (F.col("dy") < 0) & (F.col("dx") == -F.col("dy")))
    bad_size = (F.col("n_cols") < 1) | (F.col("n_rows") < 1)
    return (
        F.when(rot, "rotation")
        .when(bad_crs, "crs")
        .when(bad_cell, "cell")
        .when(bad_size, "size")
    )


def validate_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene with ``ok`` and the first failing check as ``reason``."""
    return scenes.select(
        "scene_id",
        scene_reason().isNull().alias("ok"),
        scene_reason().alias("reason"),
    )


def rejected_scenes(scenes: DataFrame) -> DataFrame:
    """Full scene rows that fail validation, with the reason (the scene quarantine)."""
    return scenes.withColumn("reason", scene_reason()).where(F.col("reason").isNotNull())


def valid_grids(scenes: DataFrame) -> DataFrame:
    """Grid columns of the scenes that cells can be computed for: no rotation and a UTM CRS.

    Less strict than :func:`scene_reason`, which also reports grids that are unusual, such as cells
    that aren't square.
    """
    straight = (F.col("rot_x") == 0) & (F.col("rot_y") == 0)
    return scenes.where(straight & crs.is_utm(F.col("epsg"))).select(*GRID_COLUMNS)


def extent_columns(prefix: str = "") -> list[F.Column]:
    """xmin, ymin, xmax, ymax of a grid, for either sign of dx and dy."""
    x1 = F.col("x0") + F.col("n_cols") * F.col("dx")
    y1 = F.col("y0") + F.col("n_rows") * F.col("dy")
    return [
        F.least(F.col("x0"), x1).alias(f"{prefix}xmin"),
        F.least(F.col("y0"), y1).alias(f"{prefix}ymin"),
        F.greatest(F.col("x0"), x1).alias(f"{prefix}xmax"),
        F.greatest(F.col("y0"), y1).alias(f"{prefix}ymax"),
    ]


def scene_extents(scenes: DataFrame) -> DataFrame:
    """The map rectangle each scene grid covers in its own CRS (rotation ignored)."""
    return scenes.select("scene_id", "epsg", *extent_columns())


def scene_latency(scenes: DataFrame) -> DataFrame:
    """Hours between acquisition and delivery, fractional, to the microsecond."""
    lag = (F.unix_micros("arrived_at") - F.unix_micros("acquired_at")) / F.lit(3_600_000_000.0)
    return scenes.select("scene_id", lag.alias("lag_hours"))


def scene_overlaps(scenes: DataFrame, bucket_m: float = 100_000.0) -> DataFrame:
    """Pairs of usable scenes in the same CRS whose extents share positive area.

    A bucketed box join keyed by CRS finds the pairs, so only scenes near each other are
    compared.  scene_a < scene_b; shares are the overlap over each scene's own area.
    """
    grids = scenes.where(scene_reason().isNull())
    left = grids.select(F.col("scene_id").alias("scene_a"), "epsg", *extent_columns("l_"))
    right = grids.select(F.col("scene_id").alias("scene_b"), "epsg", *extent_columns("r_"))
    pairs = bbox_pairs(left, right, ["epsg"], bucket_m, strict=True).where(F.col("scene_a") < F.col("scene_b"))
    w = F.least("l_xmax", "r_xmax") - F.greatest("l_xmin", "r_xmin")
    h = F.least("l_ymax", "r_ymax") - F.greatest("l_ymin", "r_ymin")
    area_a = (F.col("l_xmax") - F.col("l_xmin")) * (F.col("l_ymax") - F.col("l_ymin"))
    area_b = (F.col("r_xmax") - F.col("r_xmin")) * (F.col("r_ymax") - F.col("r_ymin"))
    return pairs.select(
        "scene_a",
        "scene_b",
        "epsg",
        (w * h).alias("overlap_m2"),
        (w * h / area_a).alias("share_a"),
        (w * h / area_b).alias("share_b"),
    )


CORNERS = (("ul", 0, 0), ("ur", 1, 0), ("lr", 1, 1), ("ll", 0, 1))


def scene_footprints_lonlat(scenes: DataFrame) -> DataFrame:
    """The four grid corners of each usable scene in WGS 84 longitude and latitude."""
    grids = valid_grids(scenes)
    corners = F.array(
        *[
            F.struct(
                F.lit(name).alias("corner"),
                (F.col("x0") + F.col("n_cols") * F.col("dx") * cx).alias("x"),
                (F.col("y0") + F.col("n_rows") * F.col("dy") * cy).alias("y"),
            )
            for name, cx, cy in CORNERS
        ]
    )
    pts = grids.select("scene_id", "epsg", F.explode(corners).alias("p"))
    ll = crs.transform_xy("p.x", "p.y", "epsg", str(crs.GEOGRAPHIC))
    return pts.select(
        "scene_id", F.col("p.corner").alias("corner"), ll["x"].alias("lon"), ll["y"].alias("lat")
    )


def covered_areas(scenes: DataFrame) -> DataFrame:
    """Per CRS what the usable scenes cover together: the map rectangle, and latitudes and longitudes.

    ``reach`` is the largest distance in degrees of longitude from the zone's ``meridian``, which also
    holds for zones at 180 degrees.
    """
    corners = scene_footprints_lonlat(scenes).join(valid_grids(scenes).select("scene_id", "epsg"), "scene_id")
    meridian = (F.col("epsg") % 100) * 6.0 - 183.0
    off = F.abs(F.pmod(F.col("lon") - meridian + 180.0, F.lit(360.0)) - 180.0)
    degrees = corners.groupBy("epsg").agg(
        F.first(meridian).alias("meridian"), F.max(off).alias("reach"), F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max")
    )
    metres = valid_grids(scenes).select("epsg", *extent_columns()).groupBy("epsg").agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")
    )
    return degrees.join(metres, "epsg")


# Reference SQL (DuckDB) over the raw ``scenes`` table, used by the tests.
SCENE_LATENCY_SQL = """
SELECT scene_id, (epoch_us(arrived_at) - epoch_us(acquired_at)) / 3600000000.0 AS lag_hours
FROM scenes
"""

SCENE_EXTENTS_SQL = """
SELECT scene_id, epsg,
       least(x0, x0 + n_cols * dx) AS xmin, least(y0, y0 + n_rows * dy) AS ymin,
       greatest(x0, x0 + n_cols * dx) AS xmax, greatest(y0, y0 + n_rows * dy) AS ymax
FROM scenes
"""

VALIDATE_SCENES_SQL = """
WITH r AS (
  SELECT scene_id,
         CASE WHEN rot_x <> 0 OR rot_y <> 0 THEN 'rotation'
              WHEN NOT (epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760) THEN 'crs'
              WHEN NOT (dx > 0 AND dy < 0 AND dx = -dy) THEN 'cell'
              WHEN n_cols < 1 OR n_rows < 1 THEN 'size' END AS reason
  FROM scenes)
SELECT scene_id, reason IS NULL AS ok, reason FROM r
"""

SCENE_OVERLAPS_SQL = """
WITH v AS (
  SELECT scene_id, epsg,
         least(x0, x0 + n_cols * dx) AS xmin, least(y0, y0 + n_rows * dy) AS ymin,
         greatest(x0, x0 + n_cols * dx) AS xmax, greatest(y0, y0 + n_rows * dy) AS ymax
  FROM scenes
  WHERE rot_x = 0 AND rot_y = 0 AND (epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760)
    AND dx > 0 AND dy < 0 AND dx = -dy AND n_cols >= 1 AND n_rows >= 1),
p AS (
  SELECT a.scene_id AS scene_a, b.scene_id AS scene_b, a.epsg,
         (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin)) * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_m2,
         (a.xmax - a.xmin) * (a.ymax - a.ymin) AS area_a, (b.xmax - b.xmin) * (b.ymax - b.ymin) AS area_b
  FROM v a JOIN v b ON a.epsg = b.epsg AND a.scene_id < b.scene_id
   AND a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax)
SELECT scene_a, scene_b, epsg, overlap_m2, overlap_m2 / area_a AS share_a, overlap_m2 / area_b AS share_b FROM p
"""
