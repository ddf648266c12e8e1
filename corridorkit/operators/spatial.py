"""Bounding-box joins through a coarse bucket grid.

Pairs of features whose boxes meet are found without comparing every pair: each box is
listed under every bucket of a regular grid it covers, the two sides join on (key, bucket),
and a pair is emitted only in the bucket that holds the lower-left corner of the two boxes'
intersection, so each pair appears once however many buckets they share.  Work grows with
the number of (box, bucket) entries, not with the product of the two sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BOX = ("xmin", "ymin", "xmax", "ymax")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1e300))


def _bucketed(df: DataFrame, prefix: str, size: float) -> DataFrame:
    xmin, ymin, xmax, ymax = (F.col(f"{prefix}{b}") for b in _BOX)
    ok = _finite(xmin) & _finite(ymin) & _finite(xmax) & _finite(ymax) & (xmin <= xmax) & (ymin <= ymax)
    return (
        df.where(ok)
        .withColumn("_bx", F.explode(F.sequence(F.floor(xmin / size), F.floor(xmax / size))))
        .withColumn("_by", F.explode(F.sequence(F.floor(ymin / size), F.floor(ymax / size))))
    )


def bbox_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    bucket_size: float,
    strict: bool = False,
) -> DataFrame:
    """Join rows of ``left`` and ``right`` whose boxes meet.

    Both sides carry box columns named ``l_xmin .. l_ymax`` and ``r_xmin .. r_ymax``
    respectively and the equality ``keys`` (for example a CRS code) under the same names.
    With ``strict`` the boxes must share a region of positive area; otherwise touching
    edges count.  ``bucket_size`` is in the boxes' units and should be near the typical
    box size.
    """
    lb = _bucketed(left, "l_", bucket_size)
    rb = _bucketed(right, "r_", bucket_size).withColumnRenamed("_bx", "_rbx").withColumnRenamed("_by", "_rby")
    lx0, ly0, lx1, ly1 = (lb[f"l_{b}"] for b in _BOX)
    rx0, ry0, rx1, ry1 = (rb[f"r_{b}"] for b in _BOX)
    cond = [lb[k] == rb[k] for k in keys] + [lb["_bx"] == rb["_rbx"], lb["_by"] == rb["_rby"]]
    if strict:
        meet = (lx0 < rx1) & (rx0 < lx1) & (ly0 < ry1) & (ry0 < ly1)
    else:
        meet = (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)
    ref_x = F.floor(F.greatest(lx0, rx0) / bucket_size)
    ref_y = F.floor(F.greatest(ly0, ry0) / bucket_size)
    joined = lb.join(rb, on=cond, how="inner").where(meet & (lb["_bx"] == ref_x) & (lb["_by"] == ref_y))
    for k in keys:
        joined = joined.drop(rb[k])
    return joined.drop("_bx", "_by", "_rbx", "_rby")
