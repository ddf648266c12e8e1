"""Gap-free numbering 0..n-1 in a sort order, globally or within groups, without one task.

A window ``row_number()`` over the whole table (or over one huge group) runs in a single
task.  Here rows are range-partitioned on (group keys, order keys) and sorted within
partitions; each row's position inside its partition comes from
``monotonically_increasing_id``; a small table of per-(partition, group) counts gives each
partition the offset of its first row within the group.  The sorted rows are checkpointed
first so both passes see the same partitioning.

Each partition holds one contiguous range of (group, order) keys, so the offsets table has
at most partitions + groups - 1 rows whatever the row count; it is broadcast on that
bound.  Groups are meant to be few (scenes, model and split labels), not row-level keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corridorkit.session import work_dir


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    name: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 0..n-1 by ascending ``order`` (within each of ``groups``)."""
    spark = df.sparkSession
    work_dir(spark)
    keys = [*groups, *order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
        .checkpoint()
    )
    first = ranged.groupBy("_pid", *groups).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = first.withColumn("_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = F.broadcast(offsets.select("_pid", *groups, "_first", "_before"))
    numbered = ranged.join(offsets, ["_pid", *groups]).withColumn(
        name, F.col("_before") + F.col("_pos") - F.col("_first")
    )
    return numbered.drop("_pid", "_pos", "_first", "_before")


def prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows before each row in ``order``, per group.

    Rows must be unique on (groups, order).  Same scheme as :func:`number_rows`: a range
    partitioning on (groups, order), a running sum inside each partition slice, and the
    totals of earlier partitions of the group from a small broadcast table.
    """
    spark = df.sparkSession
    work_dir(spark)
    keys = [*groups, *order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(*groups, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    totals = ranged.groupBy("_pid", *groups).agg(F.sum(value).alias("_tot"))
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = totals.withColumn(
        "_before", F.coalesce(F.sum("_tot").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", *groups, "_before")
    out = local.join(F.broadcast(offsets), ["_pid", *groups])
    return out.withColumn(name, F.col("_before") + F.col("_local")).drop("_pid", "_local", "_before")
