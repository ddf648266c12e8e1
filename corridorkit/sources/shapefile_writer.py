"""Line layers written as Shapefiles, each streamed to its files record by record.

The headers of a Shapefile tell its size and bounds, so these are summed up first and sent ahead of
the layer's records. A layer's ``.shp`` file gets its name last: where it exists, the layer is whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corridorkit.functions.geometry import box_of
from corridorkit.session import path_exists
from corridorkit.sources.shared_files import new_file, shared_uri

LINE = 3
# Sizes are counted in 2-byte words, as a signed 32-bit number.
MOST_WORDS = 2**31 - 1
WGS84 = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def utm_description(epsg: int) -> str:
    """The text of a ``.prj`` file for a WGS 84 UTM zone."""
    zone, south = epsg % 100, epsg > 32700
    return (
        f'PROJCS["WGS_1984_UTM_Zone_{zone}{"S" if south else "N"}",{WGS84},PROJECTION["Transverse_Mercator"],'
        f'PARAMETER["False_Easting",500000.0],PARAMETER["False_Northing",{10000000.0 if south else 0.0}],'
        f'PARAMETER["Central_Meridian",{6.0 * zone - 183}],PARAMETER["Scale_Factor",0.9996],'
        'PARAMETER["Latitude_Of_Origin",0.0],UNIT["Meter",1.0]]'
    )


def header(words: int, box: list[float]) -> bytes:
    """The first 100 bytes of the geometry file and of its index."""
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, LINE, *box, 0, 0, 0, 0)


class LayerWriter:
    """The files of one layer; attributes are the ``id`` of each record."""

    def __init__(self, folder: str, head: dict) -> None:
        if head["words"] + 50 > MOST_WORDS:
            raise ValueError(f"layer {head['layer']} is too large for a Shapefile")
        self.files, self.at, self.number = ExitStack(), 50, 0
        path, box = f"{folder}/{head['layer']}/{head['layer']}", [head[c] for c in ("xmin", "ymin", "xmax", "ymax")]
        self.shp, self.shx, self.dbf, prj, cpg = (self.files.enter_context(new_file(f"{path}.{e}")) for e in ("shp", "shx", "dbf", "prj", "cpg"))
        self.shp.write(header(50 + head["words"], box))
        self.shx.write(header(50 + 4 * head["records"], box))
        field = b"id".ljust(11, b"\0") + b"N" + bytes(4) + bytes([10, 0]) + bytes(14)
        self.dbf.write(struct.pack("<4BIHH20x", 3, 95, 7, 26, head["records"], 65, 11) + field + b"\r")
        prj.write(utm_description(head["epsg"]).encode())
        cpg.write(b"UTF-8")

    def add(self, number: int, lengths: np.ndarray, points: np.ndarray) -> None:
        """Write a line with parts of these ``lengths``."""
        starts = np.cumsum(lengths) - lengths
        body = struct.pack("<i4d2i", LINE, *points.min(axis=0), *points.max(axis=0), len(lengths), len(points))
        body += starts.astype("<i4").tobytes() + points.astype("<f8").tobytes()
        self.number += 1
        self.shp.write(struct.pack(">2i", self.number, len(body) // 2) + body)
        self.shx.write(struct.pack(">2i", self.at, len(body) // 2))
        self.dbf.write(b" " + str(number).rjust(10).encode())
        self.at += 4 + len(body) // 2

    def close(self) -> None:
        """Name the files, ``.shp`` last."""
        self.dbf.write(b"\x1a")
        self.files.close()


def write_line_layers(lines: DataFrame, layers: DataFrame, folder: str) -> DataFrame:
    """Write a Shapefile ``<folder>/<layer>/<layer>.shp`` for each row of ``layers``; returns their names and record counts.

    ``lines``: layer, id and parts, none of them empty. ``layers``: layer and epsg (UTM), a row each; one without
    lines gets a Shapefile without records. Nothing is written before the result is evaluated, which should happen once.
    """
    points = F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + F.size(part))
    sized = lines.select("layer", (26 + 2 * F.size("parts") + 8 * points).alias("words"), box_of(F.col("parts"), "box"))
    sums = sized.groupBy("layer").agg(
        F.sum("words").alias("words"), F.count("*").alias("records"), *[F.min(f"box.{c}").alias(c) for c in ("xmin", "ymin")],
        *[F.max(f"box.{c}").alias(c) for c in ("xmax", "ymax")],
    )
    heads = layers.select("layer", "epsg").join(sums, "layer", "left").na.fill(0).withColumn("id", F.lit(-1))
    rows = heads.unionByName(lines.select("layer", F.col("id").cast("int").alias("id"), "parts"), allowMissingColumns=True)
    target = shared_uri(lines.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            parts = batch["parts"]
            rings = parts.values
            x, y = (np.asarray(c) for c in rings.values.flatten())
            part_at, point_at = np.asarray(parts.offsets), np.asarray(rings.offsets)
            heads = batch.drop_columns(["parts"])
            for k, number in enumerate(batch["id"].to_pylist()):
                if number < 0:
                    if out:
                        out.close()
                    (head,) = heads.slice(k, 1).to_pylist()
                    out = LayerWriter(target, head)
                    done.append((head["layer"], head["records"]))
                else:
                    at = point_at[part_at[k] : part_at[k + 1] + 1]
                    out.add(number, np.diff(at), np.column_stack([x[at[0] : at[-1]], y[at[0] : at[-1]]]))
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["layer", "records"])

    dealt = rows.repartition(F.col("layer")).sortWithinPartitions("layer", "id")
    return dealt.mapInArrow(write, StructType.fromDDL("layer string, records long"))


def layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and content of all files of the Shapefiles below ``folder``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "path string, content binary")
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "content")


def finished_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the whole layers below ``folder``; reads no file."""
    return layer_files(spark, folder).select(F.regexp_extract("path", r"([^/]*)\.shp$", 1).alias("layer")).where("layer != ''")
