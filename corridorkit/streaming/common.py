"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, run-to-end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corridorkit.session import is_folder


def stream_table(spark: SparkSession, folder: str, pattern: str = "*", max_files: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``pattern``, read as a stream.

    Where ``pattern`` is the name of a folder, as of a table written in several files, the files in it are meant.
    The schema is taken from the files there now.  New files dropped into the folder
    arrive as new micro-batches; the checkpoint records which files were processed, so a
    restart neither loses nor repeats any of them.
    """
    folder = folder.rstrip("/")
    if is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    each_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``each_batch`` and stop.

    On a long-running deployment the same query runs with a processing-time trigger
    instead; the checkpoint makes both restartable.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if each_batch is not None:
        writer = writer.foreachBatch(each_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
