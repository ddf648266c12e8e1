"""Column expressions over geometries stored as ``array<array<struct<x, y>>>``.

One vertex list per part (line parts or polygon rings).  All helpers work row by row with
higher-order functions, so no geometry is ever exploded just to be measured.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
PARTS_TYPE = f"array<array<{POINT_TYPE}>>"


def vertex_count(parts: Column) -> Column:
    """Total number of vertices over all parts; 0 for null parts."""
    return F.coalesce(
        F.aggregate(parts, F.lit(0), lambda acc, p: acc + F.coalesce(F.size(p), F.lit(0))),
        F.lit(0),
    )


def min_part_size(parts: Column) -> Column:
    """Smallest vertex count of any part (null for null or empty parts)."""
    return F.array_min(F.transform(parts, lambda p: F.coalesce(F.size(p), F.lit(0))))


def bbox_struct(parts: Column | str) -> Column:
    """struct<xmin, ymin, xmax, ymax> over all vertices of all parts, in one pass.

    Null for null parts; +/-infinity bounds for parts without vertices.
    """
    text = parts if isinstance(parts, str) else None
    if text is None:
        inf = float("inf")
        init = F.struct(
            F.lit(inf).alias("xmin"), F.lit(inf).alias("ymin"), F.lit(-inf).alias("xmax"), F.lit(-inf).alias("ymax")
        )
        return F.aggregate(
            F.flatten(parts),
            init,
            lambda acc, p: F.struct(
                F.least(acc["xmin"], p["x"]).alias("xmin"),
                F.least(acc["ymin"], p["y"]).alias("ymin"),
                F.greatest(acc["xmax"], p["x"]).alias("xmax"),
                F.greatest(acc["ymax"], p["y"]).alias("ymax"),
            ),
        )
    return F.expr(bbox_sql(text))


def bbox_sql(parts: str) -> str:
    """SQL text of :func:`bbox_struct` for a parts expression given as SQL."""
    return (
        f"aggregate(flatten({parts}), "
        "named_struct('xmin', double('Infinity'), 'ymin', double('Infinity'), "
        "'xmax', double('-Infinity'), 'ymax', double('-Infinity')), "
        "(acc, p) -> named_struct('xmin', least(acc.xmin, p.x), 'ymin', least(acc.ymin, p.y), "
        "'xmax', greatest(acc.xmax, p.x), 'ymax', greatest(acc.ymax, p.y)))"
    )


def with_box(parts: Column, name: str = "parts", box: str = "_b") -> Column:
    """Generator yielding one row of ``parts`` (as ``name``) and its box (as ``box``).

    Used inside ``select``; the parts expression is evaluated once per row.  Because the
    two columns come out of a generator, filters on the box stay above it: had they been
    plain projections, the optimizer would copy a costly ``parts`` expression (a CRS
    transform) into every filter term that reads a bound.
    """
    return F.inline(F.transform(F.array(parts), lambda t: F.struct(t.alias(name), bbox_struct(t).alias(box))))


def box_of(parts: Column, box: str = "_b") -> Column:
    """Generator yielding one row with the box of ``parts`` as ``box``; see :func:`with_box`."""
    return F.inline(F.array(F.struct(bbox_struct(parts).alias(box))))


def bbox(box: str, prefix: str = "") -> list[Column]:
    """The four bounds of a materialized :func:`bbox_struct` column, as separate columns."""
    return [F.col(f"{box}.{b}").alias(f"{prefix}{b}") for b in ("xmin", "ymin", "xmax", "ymax")]


def segments_sql(part: str) -> str:
    """SQL text: consecutive vertex pairs of one part as array<struct<x1, y1, x2, y2>>."""
    return (
        f"CASE WHEN size({part}) >= 2 THEN zip_with(slice({part}, 1, size({part}) - 1), "
        f"slice({part}, 2, size({part}) - 1), "
        "(a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y)) "
        "ELSE CAST(array() AS array<struct<x1:double,y1:double,x2:double,y2:double>>) END"
    )


def segments(part: Column) -> Column:
    """Consecutive vertex pairs of one part as ``array<struct<x1, y1, x2, y2>>``."""
    n = F.size(part)
    return F.when(
        n >= 2,
        F.zip_with(
            F.slice(part, 1, n - 1),
            F.slice(part, 2, n - 1),
            lambda a, b: F.struct(
                a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
            ),
        ),
    ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def planar_length(parts: Column) -> Column:
    """Sum of Euclidean segment lengths over all parts; parts are never joined."""
    per_part = F.transform(
        parts,
        lambda part: F.aggregate(
            segments(part),
            F.lit(0.0),
            lambda acc, s: acc + F.sqrt((s["x2"] - s["x1"]) ** 2 + (s["y2"] - s["y1"]) ** 2),
        ),
    )
    return F.aggregate(per_part, F.lit(0.0), lambda acc, v: acc + v)


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring; rings under three vertices have area 0.

    The ring is closed implicitly (last vertex to first), so a repeated closing vertex
    adds a zero-length edge and does not change the result.
    """
    n = F.size(ring)
    closed = F.concat(ring, F.slice(ring, 1, 1))
    twice = F.aggregate(
        F.zip_with(F.slice(closed, 1, n), F.slice(closed, 2, n), lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return F.when(n >= 3, F.abs(twice) / 2).otherwise(F.lit(0.0))
