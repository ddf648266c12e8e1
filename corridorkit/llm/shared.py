"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corridorkit.session import new_run_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to a new folder below the session's checkpoint folder and read back.

    What follows is planned on a table instead of repeating the work, and survives lost executors.
    ``options`` are those of Spark's Parquet writer.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
