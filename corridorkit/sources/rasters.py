"""Export of road-mask and label cells as 16-bit GeoTIFF tiles with no-data -1.

Cells are grouped by (scene, layer, tile) and each group, at most 256 x 256 cells, is
written as one uncompressed single-band Int16 GeoTIFF by a pandas function on the
executors.  The job returns a manifest with one row per written tile.  Tiles go to the same
file system as Spark's tables and are named once they are whole, so a task that runs twice
leaves one file for each tile.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.operators import corridor, zones
from corridorkit.operators.scenes import valid_grids
from corridorkit.session import bounded_broadcast
from corridorkit.sources.shared_files import new_file, shared_uri

TILE = 256
NODATA = -1
ROAD_VALUE = 255  # value of road cells in the road mask

MANIFEST_SCHEMA = (
    "scene_id string, layer string, tile_r int, tile_c int, path string, width int, height int, cells long"
)


def _tiff_bytes(arr: np.ndarray, x0: float, y0: float, dx: float, dy: float, epsg: int) -> bytes:
    """A little-endian baseline TIFF holding ``arr`` (int16) with GeoTIFF georeferencing."""
    h, w = arr.shape
    data = arr.astype("<i2").tobytes()
    geokeys = [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, epsg]
    nodata = f"{NODATA}\0".encode()
    entries = [
        (256, 3, 1, w), (257, 3, 1, h), (258, 3, 1, 16), (259, 3, 1, 1), (262, 3, 1, 1),
        (273, 4, 1, None), (277, 3, 1, 1), (278, 3, 1, h), (279, 4, 1, len(data)), (339, 3, 1, 2),
        (33550, 12, 3, ("d", [dx, -dy, 0.0])), (33922, 12, 6, ("d", [0.0, 0.0, 0.0, x0, y0, 0.0])),
        (34735, 3, len(geokeys), ("H", geokeys)), (42113, 2, len(nodata), ("s", nodata)),
    ]
    n = len(entries)
    ifd_size = 2 + 12 * n + 4
    extra_at = 8 + ifd_size
    extra = b""
    packed = []
    for tag, typ, count, value in entries:
        if isinstance(value, tuple):
            kind, vals = value
            blob = vals if kind == "s" else struct.pack(f"<{len(vals)}{kind}", *vals)
            if len(blob) <= 4:
                packed.append(struct.pack("<HHI", tag, typ, count) + blob.ljust(4, b"\0"))
            else:
                packed.append(struct.pack("<HHII", tag, typ, count, extra_at + len(extra)))
                extra += blob + (b"\0" if len(blob) % 2 else b"")
        elif value is None:
            packed.append(None)
        elif typ == 3:
            packed.append(struct.pack("<HHIHH", tag, typ, count, value, 0))
        else:
            packed.append(struct.pack("<HHII", tag, typ, count, value))
    data_at = extra_at + len(extra)
    packed = [p if p is not None else struct.pack("<HHII", 273, 4, 1, data_at) for p in packed]
    ifd = struct.pack("<H", n) + b"".join(packed) + struct.pack("<I", 0)
    return b"II*\0" + struct.pack("<I", 8) + ifd + extra + data


def _tile_writer(out_dir: str):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        tr, tc = int(first["tile_r"]), int(first["tile_c"])
        h = int(min(TILE, first["n_rows"] - tr * TILE))
        w = int(min(TILE, first["n_cols"] - tc * TILE))
        arr = np.full((h, w), NODATA, dtype=np.int16)
        arr[pdf["r"].to_numpy() - tr * TILE, pdf["c"].to_numpy() - tc * TILE] = pdf["value"].to_numpy()
        x0 = float(first["x0"]) + tc * TILE * float(first["dx"])
        y0 = float(first["y0"]) + tr * TILE * float(first["dy"])
        path = f"{out_dir}/{first['layer']}/scene_id={first['scene_id']}/tile_{tr:05d}_{tc:05d}.tif"
        with new_file(path) as fh:
            fh.write(_tiff_bytes(arr, x0, y0, float(first["dx"]), float(first["dy"]), int(first["epsg"])))
        return pd.DataFrame(
            [[first["scene_id"], first["layer"], tr, tc, path, w, h, len(pdf)]],
            columns=["scene_id", "layer", "tile_r", "tile_c", "path", "width", "height", "cells"],
        )

    return write


def export_label_rasters(roads: DataFrame, scenes: DataFrame, zone_table: DataFrame, out_dir: str) -> DataFrame:
    """Write road-mask and label tiles; return the manifest of written tiles."""
    road = corridor.road_cells(roads, scenes).select("scene_id", "r", "c", F.lit(ROAD_VALUE).alias("value"))
    labels = zones.zone_label_cells(zone_table, scenes).select("scene_id", "r", "c", F.col("label").alias("value"))
    cells = road.withColumn("layer", F.lit("road_mask")).unionByName(labels.withColumn("layer", F.lit("labels")))
    grids = bounded_broadcast(valid_grids(scenes))
    tiled = cells.join(grids, "scene_id").withColumns(
        {"tile_r": F.floor(F.col("r") / TILE).cast("int"), "tile_c": F.floor(F.col("c") / TILE).cast("int")}
    )
    written = tiled.groupBy("scene_id", "layer", "tile_r", "tile_c").applyInPandas(
        _tile_writer(shared_uri(scenes.sparkSession, out_dir)), MANIFEST_SCHEMA
    )
    # the manifest is written once, so reading it never writes the tiles a second time
    written.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return scenes.sparkSession.read.parquet(f"{out_dir}/manifest")
