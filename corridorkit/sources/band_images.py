"""Band images (GeoTIFF files with one band of unsigned 16-bit values) read as tables.

Files come as rows of ``path`` and ``content``. Spark cuts the directory of each image and the values
it points to out of the bytes, so only these few go to Python to be understood. The strips and
tiles that the directory lists then become rows of their own, dealt over all tasks and decoded
there: one large image keeps many tasks busy, and no task holds a whole decoded image.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorkit.session import bounded_broadcast, written
from corridorkit.sources.band_catalog import band_catalog

# Directory tags that matter, by number.
TAGS = {
    256: "n_cols", 257: "n_rows", 258: "bits", 259: "compression", 277: "samples", 317: "predictor",
    273: "strip_offsets", 278: "strip_rows", 279: "strip_lengths", 322: "tile_cols", 323: "tile_rows", 324: "tile_offsets",
    325: "tile_lengths", 33550: "scale", 33922: "tie", 34735: "keys",
}
# Value types of directory entries: bytes each, and how numpy reads them.
SIZES = {1: 1, 3: 2, 4: 4, 12: 8}
DTYPES = {1: "u1", 3: "u2", 4: "u4", 12: "f8"}
# Keys of the coordinate system: whether a tie point means a pixel's corner (1) or centre (2), and EPSG codes.
RASTER_TYPE, GEOGRAPHIC_CODE, PROJECTED_CODE, USER_DEFINED = 1025, 2048, 3072, 32767
PLAIN, DEFLATE = 1, (8, 32946)

GRID = "n_cols int, n_rows int, x0 double, y0 double, dx double, dy double, epsg int"
LAYOUT = (
    "bits int, samples int, compression int, predictor int, block_cols int, block_rows int, offsets array<long>, lengths array<long>"
)
RUN_SCHEMA = "scene_id string, band string, r int, c int, values array<int>"


def _number(data: str, at: str, size: int) -> str:
    """SQL for the unsigned number of ``size`` bytes at offset ``at``, in the byte order that ``little`` tells."""
    big = f"hex(substring({data}, CAST({at} AS INT) + 1, {size}))"
    little = ", ".join(f"hex(substring({data}, CAST({at} AS INT) + {k}, 1))" for k in range(size, 0, -1))
    return f"CAST(conv(CASE WHEN little THEN concat({little}) ELSE {big} END, 16, 10) AS BIGINT)"


def _header(little: bool, entries: dict[int, tuple[int, bytes]]) -> dict:
    """Grid and layout from the directory entries (type and bytes by tag); what is missing is left out."""
    found = {}
    for tag, (kind, data) in entries.items():
        if data and len(data) % SIZES[kind] == 0:
            found[TAGS[tag]] = np.frombuffer(data, ("<" if little else ">") + DTYPES[kind])
    one = {k: int(v[0]) for k, v in found.items() if k not in ("scale", "tie", "keys")}
    out = {"bits": one.get("bits", 1), "samples": one.get("samples", 1), "compression": one.get("compression", PLAIN), "predictor": one.get("predictor", 1)}
    out |= {k: one[k] for k in ("n_cols", "n_rows") if one.get(k)}
    keys = found.get("keys", np.zeros(0, int))
    codes = {int(k): int(v) for k, place, _, v in keys[4 : len(keys) // 4 * 4].reshape(-1, 4) if place == 0}
    epsg = codes.get(PROJECTED_CODE) or codes.get(GEOGRAPHIC_CODE)
    if epsg and epsg != USER_DEFINED:
        out["epsg"] = epsg
    if len(found.get("scale", ())) >= 2 and len(found.get("tie", ())) >= 6:
        (dx, dy), (i, j, _, x, y) = found["scale"][:2].tolist(), found["tie"][:5].tolist()
        half = 0.5 if codes.get(RASTER_TYPE) == 2 else 0.0
        out |= {"x0": x - (i + half) * dx, "y0": y + (j + half) * dy, "dx": dx, "dy": -dy}
    form = "tile" if "tile_offsets" in found else "strip"
    if f"{form}_offsets" in found and f"{form}_lengths" in found and "n_cols" in out and "n_rows" in out:
        out["offsets"], out["lengths"] = (found[f"{form}_{k}"].astype(int).tolist() for k in ("offsets", "lengths"))
        out["block_cols"] = one.get("tile_cols") if form == "tile" else out["n_cols"]
        out["block_rows"] = one.get("tile_rows") if form == "tile" else min(one.get("strip_rows", out["n_rows"]), out["n_rows"])
    return out


def _headers(little: pd.Series, tags: pd.Series, kinds: pd.Series, values: pd.Series) -> pd.DataFrame:
    fields = [f.split()[0] for f in f"{GRID}, {LAYOUT}".split(", ")]
    rows = [
        _header(bool(order), {t: (k, bytes(v or b"")) for t, k, v in zip(*entry)}) if entry[0] is not None else {}
        for order, entry in zip(little, zip(tags, kinds, values))
    ]
    return pd.DataFrame([[row.get(f) for f in fields] for row in rows], columns=fields, dtype=object)


def with_headers(files: DataFrame) -> DataFrame:
    """The band images among ``files`` with ``scene_id``, ``band`` and ``header``, whose fields are null where the image lacks them.

    Which file is the image of a band is decided as in the band catalog. Repeated rows stay.
    """
    images = files.select("path", "content").join(bounded_broadcast(written(band_catalog(files), "band-catalog")), "path")
    opened = images.withColumn("little", F.expr("substring(content, 1, 4) = X'49492A00'"))
    opened = opened.withColumn("at", F.expr(f"CASE WHEN little OR substring(content, 1, 4) = X'4D4D002A' THEN {_number('content', '4', 4)} END"))
    opened = opened.withColumn("at", F.expr("CASE WHEN at + 2 <= length(content) THEN at END")).withColumn("n", F.expr(_number("content", "at", 2)))
    directory = F.expr("CASE WHEN n > 0 THEN transform(sequence(0, n - 1), i -> substring(content, CAST(at + 3 + 12 * i AS INT), 12)) END")
    entry = f"named_struct('tag', {_number('e', '0', 2)}, 'kind', {_number('e', '2', 2)}, 'count', {_number('e', '4', 4)}, 'place', {_number('e', '8', 4)}, 'here', substring(e, 9, 4))"
    wanted = f"e.tag IN ({', '.join(map(str, TAGS))}) AND e.kind IN ({', '.join(map(str, SIZES))})"
    size = "e.count * CASE e.kind " + " ".join(f"WHEN {k} THEN {s}" for k, s in SIZES.items()) + " END"
    value = f"CASE WHEN {size} <= 4 THEN substring(e.here, 1, CAST({size} AS INT)) WHEN e.place + {size} <= length(content) THEN substring(content, CAST(e.place AS INT) + 1, CAST({size} AS INT)) END"
    parsed = opened.withColumn("entries", directory).withColumn("entries", F.expr(f"filter(transform(filter(entries, e -> length(e) = 12), e -> {entry}), e -> {wanted})"))
    parts = [F.expr(f"transform(entries, e -> {x})") for x in ("CAST(e.tag AS INT)", "CAST(e.kind AS INT)", value)]
    headers = F.pandas_udf(_headers, f"{GRID}, {LAYOUT}")
    return parsed.select("path", "scene_id", "band", "content", "little", headers("little", *parts).alias("header"))


def read_grids(files: DataFrame) -> DataFrame:
    """Per scene the grid that the headers of its band images agree on, or why there is none.

    ``reason`` is ``unreadable`` without any header that holds size, position and EPSG code, ``disagree`` where
    two differ in size or code, or by over 1 mm in position or cell size.
    """
    names = [f.split()[0] for f in GRID.split(", ")]
    images = with_headers(files).select("scene_id", "band", *[F.col(f"header.{n}").alias(n) for n in names]).dropDuplicates(["scene_id", "band"])
    readable = F.expr(" AND ".join(f"{n} IS NOT NULL" for n in names))
    grids = images.select("scene_id", "band", F.when(readable, F.struct(*names)).alias("g"))
    apart = F.lit(False)
    for n in names:
        apart = apart | (F.max(f"g.{n}") - F.min(f"g.{n}") > (0 if n in ("n_cols", "n_rows", "epsg") else 0.001))
    per_scene = grids.groupBy("scene_id").agg(
        F.count("g").cast("int").alias("n_images"), apart.alias("apart"), F.min_by("g", F.when(F.col("g").isNotNull(), F.col("band"))).alias("g")
    )
    reason = F.when(F.col("n_images") == 0, "unreadable").when(F.col("apart"), "disagree")
    checked = per_scene.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    ordered = ("epsg", "x0", "y0", "dx", "dy", "n_cols", "n_rows")
    return checked.select("scene_id", *[F.when(F.col("ok"), F.col(f"g.{n}")).alias(n) for n in ordered], "n_images", "ok", "reason")


def image_blocks(files: DataFrame) -> DataFrame:
    """Every strip and tile of the band images as a row with its bytes; ``data`` is null where the file is cut short."""
    images = with_headers(files).where("header.offsets IS NOT NULL AND header.block_cols > 0 AND header.block_rows > 0")
    across = "CAST(ceil(h.n_cols / h.block_cols) AS INT)"
    blocks = images.select("scene_id", "band", "little", "content", F.col("header").alias("h"), F.expr("posexplode(arrays_zip(header.offsets, header.lengths)) AS (at, b)"))
    return blocks.selectExpr(
        "scene_id", "band", "at", "little", "h.bits", "h.samples", "h.compression", "h.predictor", "h.block_cols",
        f"at DIV {across} * h.block_rows AS r", f"at % {across} * h.block_cols AS c",
        f"least(h.block_rows, h.n_rows - at DIV {across} * h.block_rows) AS n_rows", f"least(h.block_cols, h.n_cols - at % {across} * h.block_cols) AS n_cols",
        "CASE WHEN b.offsets + b.lengths <= length(content) THEN substring(content, CAST(b.offsets AS INT) + 1, CAST(b.lengths AS INT)) END AS data",
    ).where("n_rows > 0")


def decode_block(block: dict) -> np.ndarray | None:
    """Values of one strip or tile, cut to the image; null for damaged data and other kinds of image."""
    data, width = block["data"], block["block_cols"]
    if data is None or (block["bits"], block["samples"]) != (16, 1) or block["predictor"] not in (1, 2):
        return None
    if block["compression"] in DEFLATE:
        try:
            data = zlib.decompress(data)
        except zlib.error:
            return None
    elif block["compression"] != PLAIN:
        return None
    size = 2 * width * block["n_rows"]
    if len(data) < size:
        return None
    values = np.frombuffer(data[:size], "<u2" if block["little"] else ">u2").reshape(-1, width)
    if block["predictor"] == 2:
        values = np.cumsum(values, axis=1, dtype=np.uint16)
    return values[:, : block["n_cols"]].astype(np.int32)


def read_band_images(files: DataFrame) -> DataFrame:
    """Pixel values of the band images: per row the ``values`` of image row ``r`` from column ``c`` on.

    A strip or tile that can't be read gives one row with null ``values``; see :func:`whole_images`.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                (block,) = batch.slice(at, 1).to_pylist()
                values = decode_block(block)
                rows = [None] if values is None else list(values)
                columns = [
                    pa.array([block["scene_id"]] * len(rows)), pa.array([block["band"]] * len(rows)),
                    pa.array(np.arange(len(rows), dtype=np.int32) + block["r"], pa.int32()), pa.array([block["c"]] * len(rows), pa.int32()),
                    pa.array(rows, pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["scene_id", "band", "r", "c", "values"])

    # Repeated files give equal blocks; keeping one of each also deals the blocks over all tasks.
    return image_blocks(files).dropDuplicates(["scene_id", "band", "at"]).mapInArrow(decode, RUN_SCHEMA)


def whole_images(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``runs`` of the images that could be read in full, and the ``scene_id`` and ``band`` of the damaged others."""
    damaged = runs.where(F.col("values").isNull()).select("scene_id", "band").distinct()
    return runs.join(bounded_broadcast(damaged), ["scene_id", "band"], "left_anti"), damaged


def as_pixels(runs: DataFrame, delivered: Column) -> DataFrame:
    """``runs`` as one row for each pixel, in the form of the pixel table; ``delivered`` becomes ``ingested_at``."""
    each = runs.select("scene_id", "band", "r", "c", F.posexplode("values").alias("step", "dn"))
    return each.select("scene_id", "band", "r", (F.col("c") + F.col("step")).alias("c"), "dn", delivered.alias("ingested_at"))
