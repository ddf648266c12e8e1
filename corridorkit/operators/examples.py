"""Training examples from the feature table: labelled rows, a reproducible split, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.sources.feature_table import FEATURES, GOOD_FEATURE_ROWS_SQL

CELL_KEY = ["scene_id", "r", "c"]

# Share of examples in the training split and the seed of the hash that assigns splits.
TRAIN_SHARE = 0.8
SPLIT_SEED = 42


def _threshold(share: float) -> str:
    """The 8-hex-digit prefix below which a hash goes to the training split."""
    return f"{int(share * 16**8):08x}"


def split_column(seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> F.Column:
    """'train' when the MD5 of 'seed:scene_id:r:c' starts below share * 16^8, else 'test'.

    The split depends only on the cell, so it is the same however the data is partitioned,
    and every row of a cell lands in the same split.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.col("scene_id"), F.col("r").cast("string"), F.col("c").cast("string"))
    h = F.substring(F.md5(text), 1, 8)
    return F.when(h < F.lit(_threshold(share)), F.lit("train")).otherwise(F.lit("test"))


def labelled(table: DataFrame) -> DataFrame:
    """Rows labelled 0 or 1."""
    return table.where(F.col("label").isin(0, 1))


def unlabelled(table: DataFrame) -> DataFrame:
    """Rows labelled -1."""
    return table.where(F.col("label") == -1)


def examples(table: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """Labelled feature rows with their split."""
    return labelled(table).withColumn("split", split_column(seed, share))


def train_test_split(table: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    return examples(table, seed, share).select(*CELL_KEY, "label", "split")


def split_counts(table: DataFrame) -> DataFrame:
    return examples(table).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def feature_array() -> F.Column:
    """[b1..b7, b10] narrowed to 32-bit floats, in that fixed order."""
    return F.array(*[F.col(b).cast("float") for b in FEATURES])


def assemble_features(table: DataFrame) -> DataFrame:
    return examples(table).select(*CELL_KEY, feature_array().alias("features"), "label", "split")


def labelled_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("scene_id").agg(
        F.count(F.when(F.col("label") != -1, 1)).alias("labelled"),
        F.count(F.when(F.col("label") == -1, 1)).alias("unlabelled"),
    )


def thermal_by_label(table: DataFrame) -> DataFrame:
    return table.groupBy("scene_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("b10").alias("mean_b10"), F.avg("b4").alias("mean_b4")
    )


def feature_label_conflicts(table: DataFrame) -> DataFrame:
    """Cells of the feature table whose rows carry two or more distinct labels."""
    per_label = table.groupBy(*CELL_KEY, "label").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_label.groupBy(*CELL_KEY)
        .agg(
            F.sort_array(F.collect_list("label")).alias("labels"),
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("_k"),
        )
        .where(F.col("_k") >= 2)
        .select(*CELL_KEY, "labels", "n_rows")
    )


def class_balance(features: DataFrame) -> DataFrame:
    """Rows per scene of the corridor feature table, by label class."""
    return features.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label") == 0, 1)).alias("class0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("class1"),
        F.count(F.when(F.col("label") == -1, 1)).alias("unlabelled"),
    )


# Reference SQL (DuckDB) over the raw ``pixel_samples`` table, used by the tests.
_EXAMPLES_SQL = GOOD_FEATURE_ROWS_SQL + """,
ex AS (
  SELECT *, CASE WHEN substr(md5('42:' || scene_id || ':' || CAST(r AS VARCHAR) || ':' || CAST(c AS VARCHAR)), 1, 8)
                      < 'cccccccc' THEN 'train' ELSE 'test' END AS split
  FROM good WHERE label IN (0, 1))
"""

TRAIN_TEST_SPLIT_SQL = _EXAMPLES_SQL + "SELECT scene_id, r, c, label, split FROM ex"

SPLIT_COUNTS_SQL = _EXAMPLES_SQL + "SELECT split, label, count(*) AS n FROM ex GROUP BY split, label"

LABELLED_COUNTS_SQL = GOOD_FEATURE_ROWS_SQL + """
SELECT scene_id, count(*) FILTER (WHERE label <> -1) AS labelled, count(*) FILTER (WHERE label = -1) AS unlabelled
FROM good GROUP BY scene_id
"""

THERMAL_BY_LABEL_SQL = GOOD_FEATURE_ROWS_SQL + """
SELECT scene_id, label, count(*) AS n, avg(b10) AS mean_b10, avg(b4) AS mean_b4 FROM good GROUP BY scene_id, label
"""

FEATURE_LABEL_CONFLICTS_SQL = GOOD_FEATURE_ROWS_SQL + """
SELECT scene_id, r, c, list(DISTINCT label ORDER BY label) AS labels, count(*) AS n_rows
FROM good GROUP BY scene_id, r, c HAVING count(DISTINCT label) >= 2
"""
