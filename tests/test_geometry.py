"""Box helpers: same bounds as the plain box expression, computed once under filters."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from corridorkit.functions import crs
from corridorkit.functions.geometry import PARTS_TYPE, bbox_struct, box_of, with_box
from corridorkit.session import spread

# Made-up geometries for the test, including null parts, an empty part list, a part
# without vertices and a one-vertex part.
ROWS = [
    (1, [[(0.0, 0.0), (2.0, 1.0)], [(-1.0, 5.0)]]),
    (2, None),
    (3, []),
    (4, [[]]),
    (5, [[(3.5, -2.0), (3.5, -2.0), (7.25, 4.0)]]),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, f"id int, parts {PARTS_TYPE}")


def _bounds(row, name):
    b = row[name]
    return None if b is None else tuple(b)


def test_with_box_keeps_parts_and_matches_the_plain_box(spark):
    df = _frame(spark)
    plain = {r["id"]: (r["parts"], _bounds(r, "_b")) for r in df.select("id", "parts", bbox_struct(F.col("parts")).alias("_b")).collect()}
    boxed = {r["id"]: (r["parts"], _bounds(r, "_b")) for r in df.select("id", with_box(F.col("parts"), "parts", "_b")).collect()}
    only_box = {r["id"]: _bounds(r, "_bb") for r in df.select("id", box_of(F.col("parts"), "_bb")).collect()}
    assert boxed == plain
    assert only_box == {k: v[1] for k, v in plain.items()}
    assert plain[1][1] == (-1.0, 0.0, 2.0, 5.0)
    assert plain[2][1] is None
    assert plain[4][1] == (math.inf, math.inf, -math.inf, -math.inf)


def test_filter_on_the_box_does_not_copy_the_transform(spark):
    df = _frame(spark).withColumn("epsg", F.lit(32633))
    moved = df.select("id", with_box(crs.transform_parts("parts", "epsg", "4326"), "parts", "_b"))
    kept = moved.where((F.col("_b.xmin") <= 100.0) & (F.col("_b.ymax") >= -100.0) & (F.col("_b.xmax") > -1e9))
    plan = kept._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    filter_lines = [line for line in text.split("\n") if "Filter" in line]
    assert filter_lines, text
    assert all("lambdafunction" not in line for line in filter_lines), filter_lines
    # the filtered rows are the ones whose projected box passes the test
    assert {r["id"] for r in kept.collect()} == {1, 5}


def test_spread_uses_the_shuffle_partition_count(spark):
    df = _frame(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for spread_df in (spread(df, "id"), spread(df)):
        assert spread_df.rdd.getNumPartitions() == n
        assert sorted(spread_df.collect()) == sorted(df.collect())
