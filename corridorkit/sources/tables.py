"""Parquet tables of the workload, read by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("scenes", "band_files", "pixels", "roads", "zones", "pixel_samples", "stage_log", "image_files", "vector_files")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base/<name>.parquet``.

    Columns are selected by the callers, so Parquet column pruning and filter pushdown
    reach the scan.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
