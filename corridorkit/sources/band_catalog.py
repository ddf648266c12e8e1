"""Band image catalog built from a listing of scene folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight bands every scene needs for the feature table: reflective B1..B7 and thermal B10.
REQUIRED_BANDS = ("B1", "B2", "B3", "B4", "B5", "B6", "B7", "B10")

# A band image is a file whose name ends in _B<digits>.TIF, the extension in any case.
BAND_FILE_PATTERN = r"_B([0-9]+)\.(?i:TIF)\z"


def band_catalog(listing: DataFrame) -> DataFrame:
    """One row per (scene_id, band) with the band image's path.

    ``listing`` has a ``path`` column of ``.../<scene_id>/<file>``.  Sidecars, text files,
    thumbnails and quality images are skipped; repeated listing rows count once; when two
    paths name the same band of a scene the lexicographically smaller path is kept.
    """
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.element_at(F.split("path", "/"), -2)
    digits = F.regexp_extract(name, BAND_FILE_PATTERN, 1)
    bands = listing.select(
        "path",
        folder.alias("scene_id"),
        F.concat(F.lit("B"), digits).alias("band"),
        digits.alias("_digits"),
    ).where((F.col("_digits") != "") & (F.size(F.split("path", "/")) >= 2))
    return bands.groupBy("scene_id", "band").agg(F.min("path").alias("path"))


def list_band_files(spark: SparkSession, root: str) -> DataFrame:
    """List files below ``root`` as a ``path`` column without reading their bytes."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )


def scene_completeness(scenes: DataFrame, listing: DataFrame) -> DataFrame:
    """Per scene: how many of the eight required bands are listed and which are missing."""
    required = F.array(*[F.lit(b) for b in REQUIRED_BANDS])
    present = band_catalog(listing).groupBy("scene_id").agg(F.collect_set("band").alias("bands"))
    joined = scenes.select("scene_id").join(present, "scene_id", "left")
    have = F.coalesce(F.col("bands"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda b: ~F.array_contains(have, b))
    return joined.select(
        "scene_id",
        (F.lit(len(REQUIRED_BANDS)) - F.size(missing)).cast("int").alias("n_bands"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("complete"),
    )


# Reference SQL (DuckDB) over the raw ``band_files`` and ``scenes`` tables, used by the tests.
BAND_CATALOG_SQL = r"""
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder,
         regexp_extract(regexp_extract(path, '[^/]+$', 0), '_B([0-9]+)\.(?i:TIF)\z', 1) AS digits
  FROM band_files WHERE path LIKE '%/%')
SELECT folder AS scene_id, 'B' || digits AS band, min(path) AS path
FROM f WHERE digits <> '' GROUP BY folder, digits
"""

SCENE_COMPLETENESS_SQL = r"""
WITH req(band, ord) AS (VALUES ('B1',1),('B2',2),('B3',3),('B4',4),('B5',5),('B6',6),('B7',7),('B10',8)),
f AS (
  SELECT DISTINCT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS scene_id,
         'B' || regexp_extract(regexp_extract(path, '[^/]+$', 0), '_B([0-9]+)\.(?i:TIF)\z', 1) AS band
  FROM band_files WHERE path LIKE '%/%'
    AND regexp_extract(regexp_extract(path, '[^/]+$', 0), '_B([0-9]+)\.(?i:TIF)\z', 1) <> ''),
m AS (
  SELECT s.scene_id, req.band, req.ord, f.band IS NOT NULL AS present
  FROM scenes s CROSS JOIN req LEFT JOIN f ON f.scene_id = s.scene_id AND f.band = req.band)
SELECT scene_id, CAST(count(*) FILTER (WHERE present) AS INTEGER) AS n_bands,
       coalesce(list(band ORDER BY ord) FILTER (WHERE NOT present), []) AS missing,
       count(*) FILTER (WHERE NOT present) = 0 AS complete
FROM m GROUP BY scene_id
"""
