"""Python functions over whole rows, run in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows turned into Python objects at a time; keeps a worker's memory to a few long texts.
CHUNK_ROWS = 256


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: T.StructType,
    prepare: Callable[[], Callable[[list[str]], tuple[list | pa.Array, ...]]],
    keep_text: bool = False,
) -> DataFrame:
    """``df`` with the columns of ``fields`` computed from each whole text.

    ``prepare`` runs once per task and returns the function that maps a few texts to one
    list or Arrow array of values per new column. A null text counts as empty. A column of ``df`` that has the
    name of a new column is replaced. The text itself comes back only if ``keep_text``.
    """
    others = [f for f in df.schema.fields if f.name not in {*fields.names, text}]
    kept = [T.StructField(text, T.StringType())] if keep_text and text not in fields.names else []
    source = df.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = T.StructType([*others, *kept, *fields.fields])
    new_types = list(to_arrow_schema(fields).types)
    names, passed = schema.names, len(others) + len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                texts = [x or "" for x in part.column(part.num_columns - 1).to_pylist()]
                made = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(each(texts), new_types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:passed], *made], names=names)

    rows = source.mapInArrow(run, schema)
    return rows.select(*[f"`{c}`" for c in df.columns if c in names], *[f"`{n}`" for n in fields.names if n not in df.columns])
