"""Road cells, corridors and the corridor feature table.

Road cells are the all-touched cells of usable current roads put into each usable scene's
grid CRS.  A corridor widens them by k cells (a (2k+1)^2 square, clipped to the grid).
The feature table joins the current band values of every corridor cell, keeps cells with
some reflectance above zero and attaches the burned zone label.

Every shuffle here is keyed by the cell or its tile, never by scene alone, so a
scene that holds a large share of the pixels spreads over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions.calibration import FEATURE_BANDS, REFLECTIVE_BANDS, reflectance, temperature
from corridorkit.functions.geometry import planar_length
from corridorkit.operators.pixels import current_band_columns
from corridorkit.operators.rasterize import buffer_cells, line_cells
from corridorkit.operators.roads import road_scene_pairs, usable_roads
from corridorkit.operators.scenes import valid_grids
from corridorkit.operators.zones import attach_labels, zone_label_cells
from corridorkit.session import bounded_broadcast, written

CELL_KEY = ["scene_id", "r", "c"]
FEATURE_COLUMNS = ["b1", "b2", "b3", "b4", "b5", "b6", "b7", "b10"]
FEATURE_SCHEMA = (
    "scene_id string, r int, c int, b1 double, b2 double, b3 double, b4 double, b5 double, "
    "b6 double, b7 double, b10 double, label int"
)


def road_cells_per_road(
    roads: DataFrame, scenes: DataFrame, extra: tuple[str, ...] = (), current: bool = True
) -> DataFrame:
    """Distinct (scene_id, feature_id, *extra, r, c) touched by each usable road."""
    pairs = road_scene_pairs(usable_roads(roads, current=current), scenes, extra=extra)
    keys = ["scene_id", "feature_id", *extra]
    return line_cells(pairs, keys).distinct()


def road_cells(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Every cell some road touches, per usable scene, with the number of roads touching it."""
    per_road = road_cells_per_road(roads, scenes)
    return per_road.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("n_roads"))


def _bounds(scenes: DataFrame) -> DataFrame:
    return bounded_broadcast(valid_grids(scenes).select("scene_id", "n_rows", "n_cols"))


def buffer_road_cells(roads: DataFrame, scenes: DataFrame, k: int = 1) -> DataFrame:
    """The corridor: every grid cell within k cells of a road cell (diagonals included), once."""
    return corridor_of(road_cells_per_road(roads, scenes), scenes, k)


def corridor_of(per_road: DataFrame, scenes: DataFrame, k: int = 1) -> DataFrame:
    """The corridor around the cells of :func:`road_cells_per_road`."""
    return buffer_cells(per_road.select(*CELL_KEY).distinct(), _bounds(scenes), k)


def corridor_share_per_scene(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per usable scene: grid size, road cells, corridor cells and the corridor's share."""
    grids = valid_grids(scenes)
    rc = road_cells_per_road(roads, scenes).select(*CELL_KEY).distinct()
    n_road = rc.groupBy("scene_id").agg(F.count(F.lit(1)).alias("road_cells"))
    n_cor = buffer_cells(rc, _bounds(scenes), 1).groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("corridor_cells")
    )
    grid_cells = F.col("n_rows").cast("long") * F.col("n_cols")
    out = grids.join(n_road, "scene_id", "left").join(n_cor, "scene_id", "left")
    return out.select(
        "scene_id",
        grid_cells.alias("grid_cells"),
        F.coalesce("road_cells", F.lit(0)).cast("long").alias("road_cells"),
        F.coalesce("corridor_cells", F.lit(0)).cast("long").alias("corridor_cells"),
        (F.coalesce("corridor_cells", F.lit(0)) / grid_cells).alias("share"),
    )


def approx_corridor_cells(roads: DataFrame, scenes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct corridor cells per usable scene, for sizing.

    The widened cells are counted with HyperLogLog++ (relative standard deviation
    ``rsd``) straight from the expansion, skipping the distinct shuffle of the exact count.
    """
    rc = road_cells_per_road(roads, scenes).select(*CELL_KEY).distinct()
    b = _bounds(scenes).select("scene_id", F.col("n_rows").alias("_nr"), F.col("n_cols").alias("_nc"))
    j = rc.join(b, "scene_id")
    r_seq = F.sequence(F.greatest(F.col("r") - 1, F.lit(0)), F.least(F.col("r") + 1, F.col("_nr") - 1))
    c_seq = F.sequence(F.greatest(F.col("c") - 1, F.lit(0)), F.least(F.col("c") + 1, F.col("_nc") - 1))
    grown = j.select("scene_id", "_nc", F.explode(r_seq).alias("r"), "c").select(
        "scene_id", (F.col("r").cast("long") * F.col("_nc")).alias("_base"), F.explode(c_seq).alias("c")
    )
    return grown.groupBy("scene_id").agg(
        F.approx_count_distinct(F.col("_base") + F.col("c"), rsd).cast("long").alias("cells")
    )


def roads_per_scene(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Which roads touch which usable scene's grid, with the number of cells each touches."""
    per_road = road_cells_per_road(roads, scenes, extra=("highway",))
    return per_road.groupBy("scene_id", "feature_id", "highway").agg(F.count(F.lit(1)).alias("n_cells"))


def classify_roads(roads: DataFrame, scenes: DataFrame, scored: DataFrame) -> DataFrame:
    """Per scene and road the mean road probability of the ``scored`` cells that the road itself touches."""
    return judged_roads(road_cells_per_road(roads, scenes, extra=("highway",)), scored)


def judged_roads(per_road: DataFrame, scored: DataFrame) -> DataFrame:
    """:func:`classify_roads` for cells that are already known.

    ``per_road`` comes from :func:`road_cells_per_road`, with the column ``highway``.
    """
    cells = per_road.join(scored.select(*CELL_KEY, "p1"), CELL_KEY)
    judged = cells.groupBy("scene_id", "feature_id", "highway").agg(F.count(F.lit(1)).alias("n_cells"), F.avg("p1").alias("mean_p1"))
    return judged.withColumn("prediction", F.when(F.col("mean_p1") > 0.5, 1).otherwise(0))


def road_length_per_scene(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Planar length in the scene CRS of the whole roads that touch each usable scene's grid."""
    pairs = road_scene_pairs(usable_roads(roads), scenes)
    touching = line_cells(pairs, ["scene_id", "feature_id"]).select("scene_id", "feature_id").distinct()
    lengths = pairs.select("scene_id", "feature_id", planar_length(F.col("parts")).alias("_len"))
    return touching.join(lengths, ["scene_id", "feature_id"]).groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("roads"), F.sum("_len").alias("length_m")
    )


def corridor_cells_by_highway(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per usable scene and road class: roads touching the grid and k = 1 corridor cells."""
    per_road = road_cells_per_road(roads, scenes, extra=("highway",))
    n_roads = per_road.groupBy("scene_id", "highway").agg(F.countDistinct("feature_id").alias("roads"))
    cls_cells = per_road.select("scene_id", "highway", "r", "c").distinct()
    corridor = buffer_cells(cls_cells, _bounds(scenes), 1, keys=("scene_id", "highway"))
    n_cells = corridor.groupBy("scene_id", "highway").agg(F.count(F.lit(1)).alias("cells"))
    return n_roads.join(n_cells, [n_roads.scene_id == n_cells.scene_id, n_roads.highway.eqNullSafe(n_cells.highway)]).select(
        n_roads.scene_id, n_roads.highway, "roads", "cells"
    )


def road_edit_cell_delta(roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Cells whose road status differs between first versions and current versions."""
    first = roads.where(F.col("version") == 1).dropDuplicates(["feature_id"])
    first_cells = road_cells_per_road(first, scenes, current=False).select(*CELL_KEY).distinct()
    cur_cells = road_cells_per_road(roads, scenes).select(*CELL_KEY).distinct()
    f = first_cells.withColumn("_in_first", F.lit(True))
    c = cur_cells.withColumn("_in_cur", F.lit(True))
    both = f.join(c, CELL_KEY, "full_outer")
    change = F.when(F.col("_in_first").isNull(), "added").when(F.col("_in_cur").isNull(), "removed")
    return both.select(*CELL_KEY, change.alias("change")).where(F.col("change").isNotNull())


def sample_bands(pixels: DataFrame, roads: DataFrame, scenes: DataFrame) -> DataFrame:
    """Raw current DN of each band at every corridor cell; null where there is none."""
    corridor = written(buffer_road_cells(roads, scenes, 1), "corridor-cells")
    wide = current_band_columns(pixels, scenes, FEATURE_BANDS, cells=corridor)
    return corridor.join(wide, CELL_KEY, "left").select(
        *CELL_KEY, *[f"dn_{b.lower()}" for b in FEATURE_BANDS]
    )


def calibrated_features(wide: DataFrame, *extra: str) -> DataFrame:
    """Calibrated b1..b7 (floored reflectance) and b10 (kelvin) from dn_* columns; ``extra`` columns are kept."""
    cols = [reflectance(F.col(f"dn_{b.lower()}")).alias(b.lower()) for b in REFLECTIVE_BANDS]
    cols.append(temperature(F.col("dn_b10")).alias("b10"))
    return wide.select(*CELL_KEY, *extra, *cols)


def keep_signal(features: DataFrame) -> DataFrame:
    """Keep rows where some reflective band is above 0 (``greatest`` skips nulls)."""
    return features.where(F.greatest(*[F.col(b.lower()) for b in REFLECTIVE_BANDS]) > 0)


def corridor_features(
    scenes: DataFrame, pixels: DataFrame, roads: DataFrame, zones: DataFrame, k: int = 1
) -> DataFrame:
    """The feature table: calibrated bands and label of every kept corridor cell."""
    return features_around(road_cells_per_road(roads, scenes), scenes, pixels, zones, k)


def features_around(per_road: DataFrame, scenes: DataFrame, pixels: DataFrame, zones: DataFrame, k: int = 1) -> DataFrame:
    """The feature table of the corridor around the cells of :func:`road_cells_per_road`.

    Only pixels of the corridor are shuffled, and only once.
    """
    corridor = written(corridor_of(per_road, scenes, k), "corridor-cells")
    wide = current_band_columns(pixels, scenes, FEATURE_BANDS, cells=corridor)
    kept = keep_signal(calibrated_features(wide))
    labelled = attach_labels(kept, zone_label_cells(zones, scenes))
    return labelled.select(*CELL_KEY, *FEATURE_COLUMNS, "label")
