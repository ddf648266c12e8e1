"""Shapefiles read as tables: features with their CRS and attributes.

Files come as rows of ``path`` and ``content``. The files of a layer are brought together, and its
index (``.shx``) tells where each record lies. Spark cuts geometry and attributes of the same run of
records out of the bytes, so a large layer is decoded by many tasks and no join is needed after.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Records decoded together.
RECORDS = 1000
EXTENSIONS = ("shp", "shx", "dbf", "cpg", "prj")
# Geometry types by their number in the file; those with heights or measures count as plain ones.
LINES, POLYGONS, POINTS = (3, 13, 23), (5, 15, 25), (1, 11, 21)
FEATURE_SCHEMA = (
    "layer string, record int, kind string, epsg int, parts array<array<struct<x:double,y:double>>>, attributes map<string,string>"
)


def epsg_of(prj: Column) -> Column:
    """EPSG code of a WGS 84 coordinate system described without one: geographic, web Mercator or UTM; else null."""
    text = F.upper(F.regexp_replace(prj, r"\s", ""))

    def parameter(name: str) -> Column:
        return F.regexp_extract(text, rf'"{name}",(-?[0-9.]+)', 1).try_cast("double")

    zone = (parameter("CENTRAL_MERIDIAN") + 183) / 6
    north = parameter("FALSE_NORTHING")
    utm = (
        text.contains('"TRANSVERSE_MERCATOR"') & (parameter("SCALE_FACTOR") == 0.9996) & (parameter("FALSE_EASTING") == 500000)
        & north.isin(0.0, 10000000.0) & (zone == F.floor(zone)) & zone.between(1, 60) & (parameter("LATITUDE_OF_ORIGIN") == 0)
    )
    wgs84 = text.rlike('DATUM\\["(D_)?WGS_?(19)?84"')
    plain = text.startswith("GEOGCS")
    mercator = text.startswith("PROJCS") & text.rlike('"(MERCATOR_AUXILIARY_SPHERE|POPULAR_VISUALISATION_PSEUDO_MERCATOR)"')
    code = F.when(plain, 4326).when(mercator, 3857).when(text.startswith("PROJCS") & utm, F.when(north > 0, 32700).otherwise(32600) + zone)
    return F.when(wgs84, code).cast("int")


def layers(files: DataFrame) -> DataFrame:
    """One row for each layer with the bytes of its files, its CRS and a ``reason`` if it can't be read."""
    name, ext = F.regexp_extract("path", r"^(.*)\.[^./]+$", 1), F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    parts = files.select(name.alias("file"), ext.alias("ext"), "content").where(F.col("ext").isin(*EXTENSIONS))
    found = parts.groupBy("file").agg(*[F.max(F.when(F.col("ext") == e, F.col("content"))).alias(e) for e in EXTENSIONS])
    reason = (
        F.when(F.col("shp").isNull(), "no geometry").when(F.expr("length(shx) IS NULL OR length(shx) < 100"), "no index")
    )
    return found.select(
        F.regexp_extract("file", r"([^/]*)/[^/]*$", 1).alias("layer"), "file", "shp", "shx", "dbf", epsg_of(F.col("prj").cast("string")).alias("epsg"),
        F.upper(F.trim(F.coalesce(F.col("cpg").cast("string"), F.lit("ISO-8859-1")))).alias("encoding"), reason.alias("reason"),
    )


def _number(data: str, at: str, size: int, little: bool) -> str:
    """SQL for an unsigned number of ``size`` bytes at offset ``at``."""
    pieces = [f"hex(substring({data}, {at} + {k + 1}, 1))" for k in range(size)]
    return f"CAST(conv(concat({', '.join(reversed(pieces) if little else pieces)}), 16, 10) AS INT)"


def unusable_line_layers(files: DataFrame) -> DataFrame:
    """Layer, file and ``reason`` of each line layer that can't be placed on the map, and of those without geometry."""
    kind = F.expr(_number("shp", "32", 4, True))
    reason = F.coalesce("reason", F.when(F.col("epsg").isNull(), "no supported crs"))
    return layers(files).where(F.col("shp").isNull() | kind.isin(*LINES)).select("layer", "file", reason.alias("reason")).where("reason IS NOT NULL")


def geometry(data: bytes) -> tuple[str | None, list | None]:
    """Kind and parts of one record; null for null shapes, damaged records and other types."""
    if len(data) < 4:
        return None, None
    (kind,) = struct.unpack_from("<i", data)
    if kind in POINTS and len(data) >= 20:
        x, y = struct.unpack_from("<2d", data, 4)
        return "Point", [[{"x": x, "y": y}]]
    if kind not in LINES + POLYGONS or len(data) < 44:
        return None, None
    n_parts, n_points = struct.unpack_from("<2i", data, 36)
    at = 44 + 4 * n_parts
    if min(n_parts, n_points) < 0 or len(data) < at + 16 * n_points:
        return None, None
    starts, points = np.frombuffer(data, "<i4", n_parts, 44), np.frombuffer(data, "<f8", 2 * n_points, at).reshape(-1, 2)
    parts = [points[a:b] for a, b in zip(starts, [*starts[1:], n_points])]
    if kind in LINES:
        name = "LineString" if n_parts == 1 else "MultiLineString"
    else:  # outer rings run clockwise
        outer = sum(float(np.dot(p[:-1, 0], p[1:, 1]) - np.dot(p[1:, 0], p[:-1, 1])) < 0 for p in (q - q[:1] for q in parts))
        name = "MultiPolygon" if outer > 1 else "Polygon"
    return name, [[{"x": x, "y": y} for x, y in part.tolist()] for part in parts]


def fields_of(header: bytes) -> list[tuple[str, str, int, int]]:
    """Name in small letters, type, start and length of each attribute, after the mark for deleted records."""
    found, at = [], 1
    for entry in (header[i : i + 32] for i in range(32, len(header) - 31, 32)):
        if entry[0] == 0x0D:
            break
        found.append((entry[:11].split(b"\0")[0].decode("latin-1").lower(), chr(entry[11]), at, entry[16]))
        at += entry[16]
    return found


def attributes(record: bytes, fields: list[tuple[str, str, int, int]], encoding: str) -> dict[str, str | None]:
    """Values as text; blank ones and numbers that are all asterisks are null."""
    texts = {name: record[at : at + size].decode(encoding, "replace").strip(" \0") for name, _, at, size in fields}
    numbers = {name for name, kind, _, _ in fields if kind in "NF"}
    return {name: None if not text or (name in numbers and not text.strip("*")) else text for name, text in texts.items()}


def read_shapefiles(files: DataFrame) -> DataFrame:
    """Features of all layers: kind, CRS, parts and attributes, by ``layer`` (the folder) and ``record`` from 0 on.

    Records marked as deleted are left out. Null shapes stay, with null ``kind`` and ``parts``. ``epsg`` is null
    where the CRS is not described or not supported. Repeated files change nothing.
    """
    whole = layers(files).where("reason IS NULL")
    sized = whole.selectExpr(
        "*", "CAST((length(shx) - 100) DIV 8 AS INT) AS n",
        f"{_number('dbf', '8', 2, True)} AS head", f"{_number('dbf', '10', 2, True)} AS width",
    ).where("n > 0")
    runs = sized.select("*", F.expr(f"explode(sequence(0, n - 1, {RECORDS})) AS first")).selectExpr(
        "*", f"substring(shx, 101 + 8 * first, 8 * {RECORDS}) AS places"
    )
    start = f"2 * {_number('places', '0', 4, False)}"
    last = "length(places) - 8"
    end = f"2 * ({_number('places', last, 4, False)} + {_number('places', last + ' + 4', 4, False)}) + 8"
    units = runs.selectExpr("*", f"{start} AS start", f"{end} AS stop").selectExpr(
        "layer", "epsg", "encoding", "first", "places", "start", "substring(shp, start + 1, greatest(stop - start, 0)) AS shapes",
        "substring(dbf, 1, head) AS header", "width", f"substring(dbf, head + 1 + width * first, width * {RECORDS}) AS texts",
    )
    schema = to_arrow_schema(StructType.fromDDL(FEATURE_SCHEMA))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                (unit,) = batch.slice(at, 1).to_pylist()
                rows, width = [], unit["width"] or 0
                fields, encoding = fields_of(unit["header"] or b""), "utf-8" if unit["encoding"] in ("UTF-8", "UTF8", "65001") else "latin-1"
                for k, (place, size) in enumerate(struct.iter_unpack(">2i", unit["places"])):
                    record = (unit["texts"] or b"")[k * width : (k + 1) * width]
                    if record[:1] != b"*":
                        begin = 2 * place - unit["start"] + 8
                        kind, parts = geometry(unit["shapes"][begin : begin + 2 * size] if begin >= 8 else b"")
                        rows.append((unit["layer"], unit["first"] + k, kind, unit["epsg"], parts, list(attributes(record, fields, encoding).items())))
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(n).mapInArrow(decode, FEATURE_SCHEMA)
