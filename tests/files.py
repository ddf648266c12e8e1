"""Makes small image and vector files for tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def tiff(
    values: np.ndarray, x0: float = 500_010.0, y0: float = 4_000_020.0, cell: float = 30.0, epsg: int | None = 32633, order: str = "<", deflate: bool = False,
    predictor: int = 1, tile: int | None = None, strip: int = 3, centre: bool = False, directory_last: bool = False,
) -> bytes:
    """A GeoTIFF with one band of unsigned 16-bit values."""
    n_rows, n_cols = values.shape
    if tile:
        padded = np.zeros((-(-n_rows // tile) * tile, -(-n_cols // tile) * tile), np.uint16)
        padded[:n_rows, :n_cols] = values
        blocks = [padded[r : r + tile, c : c + tile] for r in range(0, n_rows, tile) for c in range(0, n_cols, tile)]
    else:
        blocks = [values[r : r + strip] for r in range(0, n_rows, strip)]
    if predictor == 2:
        blocks = [np.diff(b.astype(np.int64), axis=1, prepend=0).astype(np.uint16) for b in blocks]
    packed = [b.astype(f"{order}u2").tobytes() for b in blocks]
    packed = [zlib.compress(b) for b in packed] if deflate else packed
    shift = 0.5 if centre else 0.0
    keys = [1, 1, 0, 2, 1025, 0, 1, 2 if centre else 1, 3072, 0, 1, epsg or 32767]
    entries = {256: ("H", [n_cols]), 257: ("H", [n_rows]), 258: ("H", [16]), 259: ("H", [8 if deflate else 1]), 277: ("H", [1]), 317: ("H", [predictor])}
    entries |= {33550: ("d", [cell, cell, 0.0]), 33922: ("d", [0.0, 0.0, 0.0, x0 + shift * cell, y0 - shift * cell, 0.0]), 34735: ("H", keys)}
    if tile:
        entries |= {322: ("H", [tile]), 323: ("H", [tile]), 324: ("I", [0] * len(blocks)), 325: ("I", [len(b) for b in packed])}
    else:
        entries |= {273: ("I", [0] * len(blocks)), 278: ("H", [strip]), 279: ("H" if max(map(len, packed)) < 65536 else "I", [len(b) for b in packed])}
    size = 2 + 12 * len(entries) + 4
    size += sum(struct.calcsize(f"<{len(v)}{k}") for k, v in entries.values() if struct.calcsize(f"<{len(v)}{k}") > 4)
    data_at = 8 if directory_last else 8 + size
    starts = data_at + np.cumsum([0, *map(len, packed)])
    entries[324 if tile else 273] = ("I", starts[:-1].tolist())
    at = int(starts[-1]) if directory_last else 8
    head, extra = struct.pack(f"{order}H", len(entries)), b""
    for tag, (kind, data) in sorted(entries.items()):
        blob = struct.pack(f"{order}{len(data)}{kind}", *data)
        head += struct.pack(f"{order}HHI", tag, {"H": 3, "I": 4, "d": 12}[kind], len(data))
        if len(blob) > 4:
            head += struct.pack(f"{order}I", at + 2 + 12 * len(entries) + 4 + len(extra))
            extra += blob
        else:
            head += blob.ljust(4, b"\0")
    directory, body = head + bytes(4) + extra, b"".join(packed)
    start = (b"II*\0" if order == "<" else b"MM\0*") + struct.pack(f"{order}I", at)
    return start + (body + directory if directory_last else directory + body)


WGS84 = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
UTM33N = (
    f'PROJCS["WGS_1984_UTM_Zone_33N",{WGS84},PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",500000.0],PARAMETER["False_Northing",0.0],'
    'PARAMETER["Central_Meridian",15.0],PARAMETER["Scale_Factor",0.9996],PARAMETER["Latitude_Of_Origin",0.0],UNIT["Meter",1.0]]'
)


def shapefile(layer: str, kind: int, shapes: list, fields: dict[str, tuple[str, int]], rows: list[tuple], deleted: tuple[int, ...] = (), encoding: str = "utf-8", prj: str | None = UTM33N) -> list[tuple[str, bytes]]:
    """Files of one layer as (path, content); ``shapes`` are lists of parts, or None for a null shape."""
    records, index, at = b"", b"", 50
    for n, parts in enumerate(shapes):
        body = struct.pack("<i", 0)
        if parts is not None:
            points = [p for part in parts for p in part]
            starts = np.cumsum([0, *map(len, parts)])[:-1].tolist()
            body = struct.pack(f"<i4d2i{len(parts)}i", kind, 0, 0, 0, 0, len(parts), len(points), *starts) + b"".join(struct.pack("<2d", *p) for p in points)
        records += struct.pack(">2i", n + 1, len(body) // 2) + body
        index += struct.pack(">2i", at, len(body) // 2)
        at += 4 + len(body) // 2
    head = [struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(x)) // 2) + struct.pack("<2i8d", 1000, kind, *[0] * 8) for x in (records, index)]
    width = 1 + sum(size for _, size in fields.values())
    table = struct.pack("<4BIHH20x", 3, 124, 1, 1, len(rows), 32 * len(fields) + 33, width)
    table += b"".join(name.encode().ljust(11, b"\0") + kind_.encode() + bytes(4) + bytes([size, 0]) + bytes(14) for name, (kind_, size) in fields.items()) + b"\r"
    for n, row in enumerate(rows):
        table += (b"*" if n in deleted else b" ") + b"".join(str(v).encode(encoding).ljust(size)[:size] for v, (_, size) in zip(row, fields.values()))
    files = {"shp": head[0] + records, "shx": head[1] + index, "dbf": table, "cpg": {"utf-8": b"UTF-8", "latin-1": b"ISO-8859-1"}[encoding]}
    if prj:
        files["prj"] = prj.encode()
    return [(f"vectors/{layer}/{layer}.{ext}", data) for ext, data in files.items()]
