"""Live per-scene, per-stage status board from the stage run log read as a stream.

A streaming aggregation keyed by (scene_id, stage) keeps the run count, the latest run by
(started_at, run_id) and the last completion time in the state store.  Late rows are
folded in whenever they arrive (the aggregates are order-free), and the checkpoint
restores the state after a restart so no run is counted twice.  Each micro-batch rewrites
the board, which holds one row per scene and stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corridorkit.operators.stages import stage_status_board
from corridorkit.streaming.common import run_to_end, stream_table


def run_board(spark: SparkSession, folder: str, state: str, pattern: str = "*") -> DataFrame:
    board_path = f"{state}/board"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(board_path)

    run_to_end(
        stage_status_board(stream_table(spark, folder, pattern)), f"{state}/checkpoint", each_batch, output_mode="complete"
    )
    return spark.read.parquet(board_path)
