"""Corridor feature rows per scene as scenes arrive, reading the scene table as a stream.

Each micro-batch of newly arrived scenes is joined with the static pixel, road and zone
tables and its feature rows are written into the scene partitions of the feature table.
Partitions are replaced with dynamic partition overwrite, so a batch replayed after a
restart rewrites the same scenes instead of appending them twice.  A scene that arrives
late is simply processed in the batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corridorkit.operators import corridor
from corridorkit.session import path_exists
from corridorkit.sources.tables import read_table
from corridorkit.streaming.common import run_to_end, stream_table


def run_scene_stream(spark: SparkSession, base: str, state: str, scenes_folder: str | None = None, pattern: str = "scenes.parquet") -> DataFrame:
    pixels = read_table(spark, base, "pixels")
    roads = read_table(spark, base, "roads")
    zones = read_table(spark, base, "zones")
    out = f"{state}/features"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist()
        rows = corridor.corridor_features(arrived, pixels.join(arrived.select("scene_id"), "scene_id", "left_semi"), roads, zones)
        whole = rows.hint("rebalance", "scene_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        whole.partitionBy("scene_id").parquet(out)
        arrived.unpersist()

    run_to_end(stream_table(spark, scenes_folder or base, pattern), f"{state}/checkpoint", each_batch)
    if not path_exists(spark, out):
        return spark.createDataFrame([], corridor.FEATURE_SCHEMA)
    return spark.read.schema(corridor.FEATURE_SCHEMA).parquet(out).select("scene_id", "r", "c", *corridor.FEATURE_COLUMNS, "label")
