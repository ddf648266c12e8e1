"""Band pixels: resolve deliveries to current values, calibrate, summarize.

A pixel is (scene_id, band, r, c).  Deliveries repeat, get corrected later and sometimes
carry invalid values, so every consumer goes through :func:`current_pixels` (one value per
pixel) or :func:`current_band_columns` (one row per cell, a column per band).  Both deal
the pixels out by square tiles, so a scene holding a large share of all pixels still spreads
over every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions.calibration import (
    FEATURE_BANDS,
    FIRST_POSITIVE_DN,
    REFLECTIVE_BANDS,
    calibrate,
    valid_dn,
)
from corridorkit.operators.numbering import number_rows
from corridorkit.session import BROADCAST_BYTES_LIMIT, bounded_broadcast, spread, written

PIXEL_KEY = ["scene_id", "band", "r", "c"]
CELL_KEY = ["scene_id", "r", "c"]

# Pixels are dealt out and sorted out by square tiles of 2^6 by 2^6 cells.
TILE_BITS = 6
TILE = ["_tr", "_tc"]

# Where whole bands are summarized, pixels are dealt out by blocks of 2^10 by 2^10 cells.
BLOCK_BITS = 10

# Memory that a tile takes at most in a broadcast, by its name and with its mask.
TILE_BYTES, MASK_BYTES = 128, 1024


def tile_columns() -> list[F.Column]:
    """Row and column of the tile that a cell lies in, named as in :data:`TILE`."""
    return [F.shiftright(side, TILE_BITS).alias(name) for side, name in zip("rc", TILE)]


def by_tile(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns of :data:`TILE`, one tile's rows in one partition.

    Groupings by a pixel or cell key together with the tile need no further shuffle. Neighbours differ
    little, so they take a fraction of the space that rows dealt out by pixel take.
    """
    return spread(rows.select("*", *tile_columns()), "scene_id", *TILE)


def _grid_bounds(scenes: DataFrame, *extra: str) -> DataFrame:
    return bounded_broadcast(
        scenes.select("scene_id", F.col("n_rows").alias("_nr"), F.col("n_cols").alias("_nc"), *extra)
    )


def _inside(r: str = "r", c: str = "c") -> F.Column:
    return F.col(r).between(0, F.col("_nr") - 1) & F.col(c).between(0, F.col("_nc") - 1)


def valid_pixels(pixels: DataFrame, scenes: DataFrame, *extra: str) -> DataFrame:
    """Delivered rows with a DN in 0..65535 inside the grid of a known scene, with ``extra`` columns of the scene."""
    return (
        pixels.where(valid_dn(F.col("dn")))
        .join(_grid_bounds(scenes, *extra), "scene_id")
        .where(_inside())
        .drop("_nr", "_nc")
    )


def pixel_quarantine(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Delivered rows that cannot be a current value, with the reason."""
    joined = pixels.join(_grid_bounds(scenes), "scene_id", "left")
    reason = (
        F.when(F.col("dn").isNull(), "dn_null")
        .when(~F.col("dn").between(0, 65535), "dn_range")
        .when(F.col("_nr").isNull(), "unknown_scene")
        .when(~_inside(), "outside_grid")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_nr", "_nc")


def clean_pixels(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """One current value per pixel: latest ingested_at, ties to the larger DN.

    ``deliveries`` counts the valid rows the pixel had, exact repeats included.
    """
    latest = F.max(F.struct("ingested_at", "dn"))
    return (
        by_tile(valid_pixels(pixels, scenes))
        .groupBy(*PIXEL_KEY, *TILE)
        .agg(latest.alias("_cur"), F.count(F.lit(1)).alias("deliveries"))
        .select(*PIXEL_KEY, F.col("_cur.dn").alias("dn"), F.col("_cur.ingested_at").alias("ingested_at"), "deliveries")
    )


def current_pixels(pixels: DataFrame, scenes: DataFrame, bands: Sequence[str] | None = None) -> DataFrame:
    """(scene_id, band, r, c, dn) current values, optionally for some bands only.

    The band filter is applied before the join and aggregation so it reaches the scan.
    """
    if bands is not None:
        pixels = pixels.where(F.col("band").isin(*bands))
    return clean_pixels(pixels, scenes).select(*PIXEL_KEY, "dn")


def calibrate_pixels(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Calibrated current value of every pixel of bands B1..B7 and B10."""
    cur = current_pixels(pixels, scenes, FEATURE_BANDS)
    return cur.select(*PIXEL_KEY, calibrate(F.col("band"), F.col("dn")).alias("value"))


def tile_masks(cells: DataFrame) -> DataFrame:
    """Per tile that holds some of ``cells`` the array ``_mask``: a number for each of its rows, with a bit for each column."""
    last = (1 << TILE_BITS) - 1
    rows = cells.groupBy("scene_id", *tile_columns(), "r").agg(F.expr(f"bit_or(shiftleft(1L, c & {last}))").alias("bits"))
    by_row = F.map_from_entries(F.collect_list(F.struct(F.col("r").bitwiseAND(last), "bits")))
    tiles = rows.groupBy("scene_id", *TILE).agg(by_row.alias("_rows"))
    return tiles.select("scene_id", *TILE, F.expr(f"transform(sequence(0, {last}), i -> coalesce(_rows[i], 0L))").alias("_mask"))


def pixels_in(pixels: DataFrame, cells: DataFrame) -> DataFrame:
    """``pixels`` of the given ``cells``, sorted out by tile and then looked up in the masks of the tiles.

    The masks take a small part of the space of the cells. They are broadcast by their number: files of
    cells are packed so well that their size says little about the memory that they need. Where they are
    too many for that, the shorter list of tiles still keeps most other pixels out of the shuffle.
    """
    last = (1 << TILE_BITS) - 1
    masks = written(tile_masks(cells), "tile-masks")
    n = masks.count()
    tiles, masks = masks.select("scene_id", *TILE), masks.toDF("_scene", "_row", "_col", "_mask")
    tiles = F.broadcast(tiles) if n * TILE_BYTES <= BROADCAST_BYTES_LIMIT else tiles.hint("merge")
    masks = F.broadcast(masks) if n * MASK_BYTES <= BROADCAST_BYTES_LIMIT else masks.hint("merge")
    near = pixels.select("*", *tile_columns()).join(tiles, ["scene_id", *TILE], "left_semi")
    among = f"scene_id = _scene AND _tr = _row AND _tc = _col AND shiftright(_mask[r & {last}], c & {last}) & 1L = 1L"
    return near.join(masks, F.expr(among), "left_semi").select(*pixels.columns)


def current_band_columns(
    pixels: DataFrame,
    scenes: DataFrame,
    bands: Sequence[str] = FEATURE_BANDS,
    cells: DataFrame | None = None,
) -> DataFrame:
    """One row per cell with the current DN of each band in a ``dn_<band>`` column.

    Per band the latest valid delivery wins (ties to the larger DN), computed in a single
    aggregation keyed by cell.  With ``cells`` (a written table) only the pixels of those cells
    are kept, before anything is shuffled.
    """
    px = valid_pixels(pixels.where(F.col("band").isin(*bands)), scenes)
    if cells is not None:
        px = pixels_in(px, cells)
    aggs = [
        F.max(F.when(F.col("band") == b, F.struct("ingested_at", "dn")))["dn"].alias(f"dn_{b.lower()}")
        for b in bands
    ]
    return by_tile(px).groupBy(*CELL_KEY, *TILE).agg(*aggs).select(*CELL_KEY, *[f"dn_{b.lower()}" for b in bands])


def non_blank_pixels(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Cells where some reflective band has reflectance above 0 (current DN >= 7273)."""
    wide = current_band_columns(pixels, scenes, REFLECTIVE_BANDS)
    positive = [F.when(F.col(f"dn_{b.lower()}") >= FIRST_POSITIVE_DN, 1).otherwise(0) for b in REFLECTIVE_BANDS]
    n_pos = sum(positive[1:], positive[0])
    return wide.select(*CELL_KEY, n_pos.cast("int").alias("n_positive")).where(F.col("n_positive") > 0)


def band_statistics(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per scene and band: count, mean and range of calibrated values, and blank pixels."""
    cur = current_pixels(pixels, scenes, FEATURE_BANDS)
    value = calibrate(F.col("band"), F.col("dn"))
    return cur.groupBy("scene_id", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(F.when(F.col("dn") == 0, 1)).alias("blank"),
    )


def numbered_scenes(scenes: DataFrame) -> DataFrame:
    """Grid size of each scene and a number ``_scene`` for its name, written as a small table."""
    numbers = number_rows(scenes.select("scene_id").where("scene_id IS NOT NULL").distinct(), ["scene_id"])
    named = scenes.join(numbers.select("scene_id", F.col("id").cast("long").alias("_scene")), "scene_id")
    return written(named.select("scene_id", "n_rows", "n_cols", "_scene"), "numbered-scenes")


def band_quantiles_approx(pixels: DataFrame, scenes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of calibrated values per scene and band.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries, so no group is ever collected; rank error is at most n / accuracy.

    Pixels are dealt out and sorted by numbers instead of names, which takes a fraction of the memory. A
    block of a scene's band stays together, so that few partial summaries are made. Calibration keeps the
    order of values, so it is left to the quantiles.
    """
    grids, n = numbered_scenes(scenes), len(FEATURE_BANDS)
    names = F.array(*map(F.lit, FEATURE_BANDS))
    rows = valid_pixels(pixels.where(F.col("band").isin(*FEATURE_BANDS)), grids, "_scene").select(
        (F.col("_scene") * n + F.array_position(names, F.col("band")) - 1).alias("_group"),
        F.expr(f"shiftleft(CAST(shiftright(r, {BLOCK_BITS}) AS LONG), 32) + shiftright(c, {BLOCK_BITS})").alias("_block"),
        F.expr("shiftleft(CAST(r AS LONG), 32) + c").alias("_cell"),
        "ingested_at", "dn",
    )
    latest = F.max(F.struct("ingested_at", "dn"))["dn"]
    current = spread(rows, "_group", "_block").groupBy("_group", "_block", "_cell").agg(latest.alias("dn"))
    found = current.groupBy("_group").agg(F.percentile_approx("dn", [0.01, 0.5, 0.99], accuracy).alias("_q")).select(
        F.expr(f"_group div {n}").alias("_scene"), F.get(names, (F.col("_group") % n).cast("int")).alias("band"), "_q"
    )
    return found.join(bounded_broadcast(grids.select("scene_id", "_scene").distinct()), "_scene").select(
        "scene_id", "band", *[calibrate(F.col("band"), F.col("_q")[i]).alias(q) for i, q in enumerate(["q01", "q50", "q99"])]
    )


def reflectance_histogram(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Counts of floored reflectance in bins of 0.05 per scene and reflective band.

    The bin is computed exactly in integers: floor((275 * dn - 2000000) / 500000), and 0
    for reflectance at or below 0.
    """
    cur = current_pixels(pixels, scenes, REFLECTIVE_BANDS)
    scaled = F.col("dn").cast("long") * 275 - 2_000_000
    bin_ = F.when(scaled > 0, F.floor(scaled / F.lit(500_000))).otherwise(F.lit(0)).cast("int")
    return (
        cur.groupBy("scene_id", "band", bin_.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("scene_id", "band", "bin", (F.col("bin") * F.lit(0.05)).alias("lower"), "n")
    )


def mask_cells(pixels: DataFrame, scenes: DataFrame, band: str = "QA_PIXEL", value: int = 1) -> DataFrame:
    """Cells whose current value of ``band`` equals ``value`` (for example fill pixels)."""
    cur = current_pixels(pixels, scenes, [band])
    return cur.where(F.col("dn") == value).select(*CELL_KEY)


def pixel_delivery_report(pixels: DataFrame) -> DataFrame:
    """Per scene and band: rows, distinct pixels, exact repeats, corrected pixels, invalid rows."""
    copies = by_tile(pixels).groupBy(*PIXEL_KEY, *TILE, "ingested_at", "dn").agg(F.count(F.lit(1)).alias("copies"))
    invalid = ~valid_dn(F.col("dn"))
    per_pixel = copies.groupBy(*PIXEL_KEY, *TILE).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        (F.max("ingested_at") != F.min("ingested_at")).alias("corrected"),
        F.sum(F.when(invalid, F.col("copies")).otherwise(0)).alias("invalid"),
    )
    return per_pixel.groupBy("scene_id", "band").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("pixels"),
        F.sum("repeats").alias("repeats"),
        F.count(F.when(F.col("corrected"), 1)).alias("corrected"),
        F.sum("invalid").alias("invalid"),
    )


# Reference SQL (DuckDB) over the raw ``pixels`` and ``scenes`` tables, used by the tests.
_CURRENT_SQL = """
WITH v AS (
  SELECT p.* FROM pixels p JOIN scenes s ON p.scene_id = s.scene_id
  WHERE p.dn IS NOT NULL AND p.dn BETWEEN 0 AND 65535
    AND p.r >= 0 AND p.r < s.n_rows AND p.c >= 0 AND p.c < s.n_cols),
cur AS (
  SELECT scene_id, band, r, c,
         arg_max(dn, (ingested_at, dn)) AS dn, max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM v GROUP BY scene_id, band, r, c)
"""

CLEAN_PIXELS_SQL = _CURRENT_SQL + "SELECT scene_id, band, r, c, dn, ingested_at, deliveries FROM cur"

CALIBRATE_PIXELS_SQL = _CURRENT_SQL + """
SELECT scene_id, band, r, c,
       CASE WHEN band = 'B10' THEN dn * 0.00341802e0 + 149e0
            ELSE greatest(dn * 2.75e-5 - 0.2e0, 0e0) END AS value
FROM cur WHERE band IN ('B1','B2','B3','B4','B5','B6','B7','B10')
"""

NON_BLANK_PIXELS_SQL = _CURRENT_SQL + """
SELECT scene_id, r, c, CAST(count(*) AS INTEGER) AS n_positive
FROM cur WHERE band IN ('B1','B2','B3','B4','B5','B6','B7') AND dn >= 7273
GROUP BY scene_id, r, c
"""

BAND_STATISTICS_SQL = _CURRENT_SQL + """,
cal AS (
  SELECT scene_id, band, dn,
         CASE WHEN band = 'B10' THEN dn * 0.00341802e0 + 149e0 ELSE greatest(dn * 2.75e-5 - 0.2e0, 0e0) END AS value
  FROM cur WHERE band IN ('B1','B2','B3','B4','B5','B6','B7','B10'))
SELECT scene_id, band, count(*) AS n, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (WHERE dn = 0) AS blank
FROM cal GROUP BY scene_id, band
"""

REFLECTANCE_HISTOGRAM_SQL = _CURRENT_SQL + """,
b AS (
  SELECT scene_id, band,
         CAST(CASE WHEN 275 * CAST(dn AS BIGINT) > 2000000 THEN (275 * CAST(dn AS BIGINT) - 2000000) // 500000 ELSE 0 END AS INTEGER) AS bin
  FROM cur WHERE band IN ('B1','B2','B3','B4','B5','B6','B7'))
SELECT scene_id, band, bin, bin * 0.05e0 AS lower, count(*) AS n FROM b GROUP BY scene_id, band, bin
"""

QA_FILL_CELLS_SQL = _CURRENT_SQL + "SELECT scene_id, r, c FROM cur WHERE band = 'QA_PIXEL' AND dn = 1"

PIXEL_DELIVERY_REPORT_SQL = """
WITH px AS (
  SELECT scene_id, band, r, c, count(*) AS rows,
         count(*) - count(DISTINCT (dn, ingested_at)) AS repeats,
         count(DISTINCT ingested_at) > 1 AS corrected,
         count(*) FILTER (WHERE dn IS NULL OR dn < 0 OR dn > 65535) AS invalid
  FROM pixels GROUP BY scene_id, band, r, c)
SELECT scene_id, band, sum(rows) AS rows, count(*) AS pixels, sum(repeats) AS repeats,
       count(*) FILTER (WHERE corrected) AS corrected, sum(invalid) AS invalid
FROM px GROUP BY scene_id, band
"""

STREAM_CURRENT_PIXELS_SQL = """
SELECT scene_id, band, r, c, arg_max(dn, (ingested_at, dn)) AS dn, max(ingested_at) AS ingested_at
FROM pixels WHERE dn IS NOT NULL AND dn BETWEEN 0 AND 65535
GROUP BY scene_id, band, r, c
"""
