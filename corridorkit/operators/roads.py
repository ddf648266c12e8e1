"""Road lines: current versions, validation, reprojection and alignment to scene grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from corridorkit.functions import crs
from corridorkit.functions.geometry import box_of, min_part_size, vertex_count, with_box
from corridorkit.operators.numbering import number_rows
from corridorkit.operators.scenes import covered_areas, extent_columns, valid_grids
from corridorkit.operators.spatial import bbox_pairs
from corridorkit.session import spread, work_dir

ROAD_COLUMNS = ("feature_id", "version", "kind", "epsg", "parts", "highway", "name", "edited_at")
LINE_KINDS = ("LineString", "MultiLineString")

# Roads are paired with scenes through buckets of this size, in metres of the scene's CRS.
BUCKET_M = 100_000.0
# How far from the scenes of a CRS a road may lie and still be put into that CRS.
MARGIN_DEG = 5.0
AREA_COLUMNS = ("epsg", "xmin", "ymin", "xmax", "ymax")


def current_roads(roads: DataFrame) -> DataFrame:
    """One row per feature_id: highest version, ties to the later edit; copies count once."""
    latest = F.max_by(F.struct(*ROAD_COLUMNS), F.struct("version", "edited_at"))
    return roads.groupBy("feature_id").agg(latest.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in ROAD_COLUMNS]
    )


def upsert_roads(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Merge ``extract`` into the ``current`` road table keyed by feature_id.

    The newer version (then the later edit) wins, so merging the same extract twice, or an
    older version of a road, changes nothing.
    """
    incoming = extract.select(*ROAD_COLUMNS)
    if current is not None:
        incoming = current.select(*ROAD_COLUMNS).unionByName(incoming)
    return current_roads(incoming)


def road_reason() -> F.Column:
    """First failing check of a road, or null: geometry, then kind, then crs."""
    bad_geometry = (
        F.col("parts").isNull() | (F.size("parts") == 0) | (min_part_size(F.col("parts")) < 2)
    )
    bad_kind = ~F.coalesce(F.col("kind").isin(*LINE_KINDS), F.lit(False))
    bad_crs = ~F.coalesce(crs.is_supported(F.col("epsg")), F.lit(False))
    return F.when(bad_geometry, "geometry").when(bad_kind, "kind").when(bad_crs, "crs")


def validate_roads(roads: DataFrame) -> DataFrame:
    """Per current road: usable or not, the first failing check and its vertex count."""
    cur = current_roads(roads)
    return cur.select(
        "feature_id",
        "version",
        road_reason().isNull().alias("ok"),
        road_reason().alias("reason"),
        vertex_count(F.col("parts")).cast("int").alias("n_vertices"),
    )


def rejected_roads(roads: DataFrame) -> DataFrame:
    """Current roads that cannot be used, with the reason (the road quarantine)."""
    return current_roads(roads).withColumn("reason", road_reason()).where(F.col("reason").isNotNull())


def usable_roads(roads: DataFrame, current: bool = True) -> DataFrame:
    """Current (or given) road rows that pass validation.

    The projection and rasterization that follow cost far more per row than the rows
    weigh, so the usable rows are dealt out evenly over all partitions.  This happens
    after the version aggregation, whose map-side combine folds repeated copies of a road
    before they are shuffled.
    """
    base = current_roads(roads) if current else roads
    return spread(base.where(road_reason().isNull()))


def renumber_roads(roads: DataFrame) -> DataFrame:
    """Current roads numbered 0..n-1 by ascending feature_id, geometry and CRS only."""
    cur = current_roads(roads).select("feature_id", "epsg", "parts")
    return number_rows(cur, ["feature_id"]).select("id", "feature_id", "epsg", "parts")


def reproject_roads(roads: DataFrame, target_epsg: int = crs.GEOGRAPHIC) -> DataFrame:
    """Every usable current road transformed vertex by vertex into ``target_epsg``."""
    if not crs.is_supported_code(target_epsg):
        raise ValueError(f"unsupported target CRS: EPSG:{target_epsg}")
    use = usable_roads(roads)
    return use.select(
        "feature_id",
        F.lit(target_epsg).alias("epsg"),
        crs.transform_parts("parts", "epsg", str(target_epsg)).alias("parts"),
    )


def near_area(area: Row, box: Column) -> Column:
    """Whether a longitude/latitude box comes near the scenes of one CRS; longitudes wrap at 180 degrees."""
    low, high = area.meridian - area.reach - MARGIN_DEG, area.meridian + area.reach + MARGIN_DEG
    east = F.lit(False)
    for turn in (-360.0, 0.0, 360.0):
        east = east | ((box["xmin"] <= high + turn) & (box["xmax"] >= low + turn))
    return east & (box["ymin"] <= area.lat_max + MARGIN_DEG) & (box["ymax"] >= area.lat_min - MARGIN_DEG)


def road_scene_pairs(usable: DataFrame, scenes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(scene, road) pairs whose road, put into the scene CRS, has a box meeting the extent.

    A road is transformed once into each CRS whose scenes it comes near, by a wide margin, and
    then joined with the extents of that CRS in map units. Its box is first cut to the area that
    the scenes cover, so a road with far-off coordinates is listed under few buckets. The
    result carries the scene grid and the road's ``parts`` in scene coordinates.
    """
    areas = covered_areas(scenes).collect()  # a row for each UTM zone and hemisphere at most
    ll_parts = crs.transform_parts("parts", "epsg", str(crs.GEOGRAPHIC))
    boxed = usable.select("feature_id", F.col("epsg").alias("road_epsg"), "parts", *extra, box_of(ll_parts, "_ll"))
    near = [F.when(near_area(a, F.col("_ll")), F.struct(*[F.lit(a[c]).alias(c) for c in AREA_COLUMNS])) for a in areas]
    none = F.lit(None).cast("struct<epsg:int,xmin:double,ymin:double,xmax:double,ymax:double>")
    routed = boxed.select("feature_id", "road_epsg", "parts", *extra, F.explode(F.array_compact(F.array(none, *near))).alias("_area"))
    routed = routed.withColumn("epsg", F.col("_area.epsg"))
    moved = routed.select(
        "feature_id", "road_epsg", "epsg", "_area", *extra, with_box(crs.transform_parts("parts", "road_epsg", "epsg"), "parts", "_b")
    )
    cut = moved.select(
        "feature_id", "road_epsg", "epsg", "parts", *extra,
        *[F.greatest(f"_b.{c}", f"_area.{c}").alias(f"l_{c}") for c in ("xmin", "ymin")],
        *[F.least(f"_b.{c}", f"_area.{c}").alias(f"l_{c}") for c in ("xmax", "ymax")],
    )
    grids = valid_grids(scenes).select("*", *extent_columns("r_"), *extent_columns("s_"))
    pairs = bbox_pairs(cut, grids, ["epsg"], BUCKET_M)
    # Materialized in the shared checkpoint folder: the pairs are small next to the
    # pixels, and every later step then plans against a plain scan instead of the
    # projection expressions.
    work_dir(usable.sparkSession)
    return pairs.drop(*[f"{side}_{c}" for side in "lr" for c in ("xmin", "ymin", "xmax", "ymax")]).checkpoint()


def align_roads(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Usable current roads in each usable scene's CRS, numbered per scene by feature_id."""
    pairs = road_scene_pairs(usable_roads(roads), scenes).select("scene_id", "feature_id", "epsg", "parts")
    numbered = number_rows(pairs, ["feature_id"], groups=["scene_id"], name="id")
    return numbered.select("scene_id", F.col("id").cast("int").alias("id"), "feature_id", "epsg", "parts")


def orphan_roads(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Usable current roads whose box meets no usable scene in that scene's CRS."""
    use = usable_roads(roads)
    matched = road_scene_pairs(use, scenes).select("feature_id").distinct()
    return use.join(matched, "feature_id", "left_anti").select(
        "feature_id", "epsg", vertex_count(F.col("parts")).cast("long").alias("n_vertices")
    )


def locate_vertices(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Grid cell of every road vertex that falls inside a usable scene's grid."""
    pairs = road_scene_pairs(usable_roads(roads), scenes)
    parts = pairs.select("scene_id", "feature_id", "x0", "y0", "dx", "dy", "n_cols", "n_rows",
                         F.posexplode("parts").alias("part", "pts"))
    verts = parts.select("*", F.posexplode("pts").alias("vertex", "p")).drop("pts")
    u = (F.col("p.x") - F.col("x0")) / F.col("dx")
    v = (F.col("p.y") - F.col("y0")) / F.col("dy")
    cells = verts.select("scene_id", "feature_id", "part", "vertex", "n_cols", "n_rows",
                         F.floor(v).alias("r"), F.floor(u).alias("c"))
    return cells.where(
        F.col("r").between(0, F.col("n_rows") - 1) & F.col("c").between(0, F.col("n_cols") - 1)
    ).select(
        "scene_id", "feature_id", F.col("part").cast("int"), F.col("vertex").cast("int"),
        F.col("r").cast("int"), F.col("c").cast("int"),
    )


# Reference SQL (DuckDB) over the raw ``roads`` table, used by the tests.
_CURRENT_ROADS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY version DESC, edited_at DESC) AS rn
    FROM roads) WHERE rn = 1)
"""

UPSERT_ROADS_SQL = _CURRENT_ROADS_SQL + (
    "SELECT feature_id, version, kind, epsg, parts, highway, name, edited_at FROM cur"
)

VALIDATE_ROADS_SQL = _CURRENT_ROADS_SQL + """
SELECT feature_id, version, reason IS NULL AS ok, reason,
       CAST(coalesce(list_sum(list_transform(parts, lambda p: len(p))), 0) AS INTEGER) AS n_vertices
FROM (
  SELECT *,
         CASE WHEN parts IS NULL OR len(parts) = 0 OR list_min(list_transform(parts, lambda p: len(p))) < 2 THEN 'geometry'
              WHEN kind IS NULL OR kind NOT IN ('LineString', 'MultiLineString') THEN 'kind'
              WHEN NOT (epsg IN (4326, 3857) OR epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760) THEN 'crs'
         END AS reason
  FROM cur)
"""

RENUMBER_ROADS_SQL = _CURRENT_ROADS_SQL + """
SELECT row_number() OVER (ORDER BY feature_id) - 1 AS id, feature_id, epsg, parts FROM cur
"""
