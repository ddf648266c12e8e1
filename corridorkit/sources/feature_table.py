"""The feature table delivered as text: typing, validation and quarantine.

All delivered columns are strings.  Columns are taken by name: ``osm_rds_idx_x`` holds the
grid **row** and ``osm_rds_idx_y`` the **column**, despite their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("b1", "b2", "b3", "b4", "b5", "b6", "b7", "b10")
TYPED_COLUMNS = ("scene_id", "r", "c", *FEATURES, "label")

# Label spellings accepted in the delivered text, after trimming white space.
LABEL_TEXT = {"-1": -1, "-1.0": -1, "0": 0, "0.0": 0, "1": 1, "1.0": 1}


def _trimmed(name: str) -> F.Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def _band(name: str) -> F.Column:
    text = _trimmed(name)
    missing = F.col(name).isNull() | (text == "") | (F.lower(text) == "nan")
    return F.when(missing, F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def _label() -> F.Column:
    text = _trimmed("label")
    out = F.lit(None).cast("int")
    for spelling, value in reversed(list(LABEL_TEXT.items())):
        out = F.when(text == spelling, F.lit(value)).otherwise(out)
    return out


def _typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "scene_id",
        _trimmed("osm_rds_idx_x").try_cast("int").alias("r"),
        _trimmed("osm_rds_idx_y").try_cast("int").alias("c"),
        *[_band(b).alias(b) for b in FEATURES],
        _label().alias("label"),
        *[F.col(b).alias(f"_raw_{b}") for b in ("osm_rds_idx_x", "osm_rds_idx_y", *FEATURES, "label")],
    )


def _reason() -> F.Column:
    bands_missing = F.lit(False)
    for b in FEATURES:
        bands_missing = bands_missing | F.col(b).isNull()
    return (
        F.when(F.col("scene_id").isNull(), "scene")
        .when(F.col("r").isNull() | F.col("c").isNull(), "cell")
        .when(F.col("label").isNull(), "label")
        .when(bands_missing, "band")
    )


def load_feature_table(raw: DataFrame) -> DataFrame:
    """Typed good rows, each distinct row once (two different rows of a cell both stay)."""
    typed = _typed(raw)
    return typed.where(_reason().isNull()).select(*TYPED_COLUMNS).dropDuplicates()


def feature_quarantine(raw: DataFrame) -> DataFrame:
    """Delivered rows that cannot be used, as delivered, with the reason."""
    typed = _typed(raw).withColumn("reason", _reason())
    return typed.where(F.col("reason").isNotNull()).select(
        "scene_id",
        F.col("_raw_osm_rds_idx_x").alias("osm_rds_idx_x"),
        F.col("_raw_osm_rds_idx_y").alias("osm_rds_idx_y"),
        *[F.col(f"_raw_{b}").alias(b) for b in FEATURES],
        F.col("_raw_label").alias("label"),
        "reason",
    )


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered feature CSV with a header, every column as text."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


# Reference SQL (DuckDB) over the raw ``pixel_samples`` table, used by the tests.
GOOD_FEATURE_ROWS_SQL = """
WITH t AS (
  SELECT scene_id,
         TRY_CAST(trim(osm_rds_idx_x) AS INTEGER) AS r, TRY_CAST(trim(osm_rds_idx_y) AS INTEGER) AS c,
""" + ",\n".join(
    f"         CASE WHEN {b} IS NULL OR trim({b}) = '' OR lower(trim({b})) = 'nan' THEN NULL "
    f"ELSE TRY_CAST(trim({b}) AS DOUBLE) END AS {b}"
    for b in FEATURES
) + """,
         CASE trim(label) WHEN '-1' THEN -1 WHEN '-1.0' THEN -1 WHEN '0' THEN 0 WHEN '0.0' THEN 0
                          WHEN '1' THEN 1 WHEN '1.0' THEN 1 END AS label
  FROM pixel_samples),
good AS (
  SELECT DISTINCT scene_id, r, c, b1, b2, b3, b4, b5, b6, b7, b10, label FROM t
  WHERE scene_id IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL AND label IS NOT NULL
    AND b1 IS NOT NULL AND b2 IS NOT NULL AND b3 IS NOT NULL AND b4 IS NOT NULL
    AND b5 IS NOT NULL AND b6 IS NOT NULL AND b7 IS NOT NULL AND b10 IS NOT NULL)
"""

LOAD_FEATURE_TABLE_SQL = GOOD_FEATURE_ROWS_SQL + "SELECT * FROM good"
