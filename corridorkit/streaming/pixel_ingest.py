"""Streaming pixel ingest: keep each pixel's current valid value as deliveries arrive.

Each micro-batch is reduced to one candidate per pixel (latest ingested_at, ties to the
larger DN, valid DNs only) and written to ``changes/batch=<id>``.  The folder of a batch is
overwritten when a batch is replayed after a restart, so replays never duplicate rows.
The current pixel table is the same reduction over all changes; because the reduction is
a maximum, the order in which batches or late corrections arrive does not matter and no
row is dropped for lateness.  :func:`compact` writes it as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorkit.functions.calibration import valid_dn
from corridorkit.operators.pixels import PIXEL_KEY, TILE, by_tile
from corridorkit.session import path_exists
from corridorkit.streaming.common import run_to_end, stream_table


def reduce_pixels(rows: DataFrame) -> DataFrame:
    """One row per pixel: the valid delivery with the latest ingested_at, ties to larger DN."""
    latest = F.max(F.struct("ingested_at", "dn"))
    return (
        by_tile(rows.where(valid_dn(F.col("dn"))))
        .groupBy(*PIXEL_KEY, *TILE)
        .agg(latest.alias("_v"))
        .select(*PIXEL_KEY, F.col("_v.dn").alias("dn"), F.col("_v.ingested_at").alias("ingested_at"))
    )


def ingest(spark: SparkSession, folder: str, state: str, pattern: str = "*") -> None:
    """Run the ingest stream over ``folder`` (files matching ``pattern``) to the end."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        reduce_pixels(batch).write.mode("overwrite").parquet(f"{state}/changes/batch={batch_id}")

    run_to_end(stream_table(spark, folder, pattern), f"{state}/checkpoint", each_batch)


def current_pixels(spark: SparkSession, state: str) -> DataFrame:
    """The current pixel table: the reduction over every change written so far."""
    if not path_exists(spark, f"{state}/changes"):
        return spark.createDataFrame([], "scene_id string, band string, r int, c int, dn int, ingested_at timestamp")
    return reduce_pixels(spark.read.parquet(f"{state}/changes").drop("batch"))


def compact(spark: SparkSession, state: str, version: int) -> DataFrame:
    """Write the current pixel table as ``current/v=<version>`` and return it."""
    path = f"{state}/current/v={version:06d}"
    current_pixels(spark, state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
