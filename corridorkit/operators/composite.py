"""One cloud-free image from all scenes that show the same ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions.calibration import FEATURE_BANDS
from corridorkit.operators.corridor import FEATURE_COLUMNS, calibrated_features, keep_signal
from corridorkit.operators.pixels import TILE, TILE_BITS, current_band_columns
from corridorkit.operators.scenes import valid_grids
from corridorkit.session import bounded_broadcast, spread

SQUARE_M = 30
# Bits of the quality band for fill, dilated cloud, cirrus, cloud and cloud shadow.
UNCLEAR_BITS = 0b11111


def composite_clear_pixels(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Median of each band over all clear looks at each 30 m square of a UTM zone.

    A look is a scene's cell with some reflectance above 0, whose centre lies in the square and whose quality value has
    none of the unclear bits; a cell without a quality value counts as clear. Squares without a look have no row, and a
    band without a value in any of them is null. Only looks at the same square meet in a group, however large a scene is.
    """
    grids = valid_grids(scenes)
    current = current_band_columns(pixels, grids, (*FEATURE_BANDS, "QA_PIXEL"))
    clear = current.where(F.coalesce(F.col("dn_qa_pixel").bitwiseAND(UNCLEAR_BITS) == 0, F.lit(True)))
    placed = clear.join(bounded_broadcast(grids.select("scene_id", "epsg", "x0", "y0", "dx", "dy")), "scene_id")
    square = [F.expr(f"floor((x0 + (c + 0.5D) * dx) / {SQUARE_M})").alias("gx"), F.expr(f"floor((y0 + (r + 0.5D) * dy) / {SQUARE_M})").alias("gy")]
    tile = [F.shiftright(side, TILE_BITS).alias(name) for side, name in zip(("gx", "gy"), TILE)]
    # The delivered numbers take less space than the calibrated ones, so they are dealt out first.
    ground = spread(placed.select(*clear.columns, "epsg", *square).select("*", *tile), "epsg", *TILE)
    looks = keep_signal(calibrated_features(ground, "epsg", "gx", "gy", *TILE))
    merged = looks.groupBy("gx", "gy", "epsg", *TILE).agg(
        F.count("*").alias("n_obs"), F.size(F.collect_set("scene_id")).cast("long").alias("n_scenes"), *[F.median(b).alias(b) for b in FEATURE_COLUMNS]
    )
    return merged.select("epsg", "gx", "gy", "n_obs", "n_scenes", *FEATURE_COLUMNS)


COMPOSITE_CLEAR_PIXELS_SQL = """
WITH valid AS (
  SELECT * FROM scenes WHERE rot_x = 0 AND rot_y = 0 AND (epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760)
), cur AS (
  SELECT p.scene_id, p.band, p.r, p.c, p.dn, epsg,
         CAST(floor((x0 + (c + 0.5::DOUBLE) * dx) / 30) AS BIGINT) AS gx, CAST(floor((y0 + (r + 0.5::DOUBLE) * dy) / 30) AS BIGINT) AS gy
  FROM pixels p JOIN valid USING (scene_id)
  WHERE dn BETWEEN 0 AND 65535 AND r BETWEEN 0 AND n_rows - 1 AND c BETWEEN 0 AND n_cols - 1
  QUALIFY row_number() OVER (PARTITION BY scene_id, band, r, c ORDER BY ingested_at DESC, dn DESC) = 1
), looks AS (
  SELECT scene_id, r, c FROM cur GROUP BY ALL
  HAVING count(*) FILTER (band IN ('B1', 'B2', 'B3', 'B4', 'B5', 'B6', 'B7') AND dn >= 7273) > 0
     AND count(*) FILTER (band = 'QA_PIXEL' AND dn % 32 > 0) = 0
), valued AS (
  SELECT *, CASE WHEN band = 'B10' THEN dn * 0.00341802::DOUBLE + 149 ELSE greatest(dn * 2.75e-5::DOUBLE - 0.2::DOUBLE, 0) END AS v
  FROM cur SEMI JOIN looks USING (scene_id, r, c)
)
SELECT epsg, gx, gy, count(DISTINCT (scene_id, r, c)) AS n_obs, count(DISTINCT scene_id) AS n_scenes,
       median(v) FILTER (band = 'B1') AS b1, median(v) FILTER (band = 'B2') AS b2, median(v) FILTER (band = 'B3') AS b3,
       median(v) FILTER (band = 'B4') AS b4, median(v) FILTER (band = 'B5') AS b5, median(v) FILTER (band = 'B6') AS b6,
       median(v) FILTER (band = 'B7') AS b7, median(v) FILTER (band = 'B10') AS b10
FROM valued GROUP BY epsg, gx, gy
"""
