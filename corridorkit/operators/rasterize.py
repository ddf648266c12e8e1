"""Rasterization of lines and polygons onto scene grids, as Spark row expansions.

Coordinates are first put in grid units, u = (x - x0) / dx (columns) and v = (y - y0) / dy
(rows), so cell (r, c) is the half-open square [c, c + 1) x [r, r + 1).

* Lines mark every cell a segment shares a point with ("all touched").  Each segment is
  expanded to the columns it spans and, per column, to the rows its piece in that column
  spans.  Ranges are clamped to the grid before they are exploded, so the work is
  proportional to the cells inside the grid, never to the length of the line outside it.
* Polygons mark their boundary cells (as lines) and every cell whose centre is inside by
  the even-odd rule over all rings, found by scanline: each edge yields the rows whose
  centre line it crosses, crossings of one (feature, row) are sorted and paired, and each
  pair fills a run of columns.

Input rows carry the grid (x0, y0, dx, dy, n_cols, n_rows) and the geometry in grid CRS.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.functions.geometry import segments_sql

GRID = ("x0", "y0", "dx", "dy", "n_cols", "n_rows")


def _grid_segments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per segment with endpoints in grid units (u1, v1, u2, v2)."""
    parts = df.select(*keys, *GRID, F.explode("parts").alias("_pts"))
    segs = parts.select(*keys, *GRID, F.explode(F.expr(segments_sql("_pts"))).alias("s"))
    return segs.selectExpr(
        *keys, "n_cols", "n_rows",
        "(s.x1 - x0) / dx AS u1", "(s.y1 - y0) / dy AS v1",
        "(s.x2 - x0) / dx AS u2", "(s.y2 - y0) / dy AS v2",
    )


def segment_cells(segs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells inside the grid touched by each segment: (keys..., r, c), possibly repeated.

    Per segment, ordered so that ua <= ub: the columns floor(ua)..floor(ub) clamped to
    the grid; per column, the piece of the segment with u in [c, c + 1) spans v from
    v_lo (at its left end) to v_hi (at its right end, which is open unless the segment
    itself ends inside the column).  At an open end the row reached from below is
    ceil(v) - 1 and the row reached from above is floor(v).
    """
    k = list(keys)
    s = segs.selectExpr(
        *k, "n_cols", "n_rows",
        "least(u1, u2) AS ua", "greatest(u1, u2) AS ub",
        "CASE WHEN u1 <= u2 THEN v1 ELSE v2 END AS va", "CASE WHEN u1 <= u2 THEN v2 ELSE v1 END AS vb",
    ).where(
        "greatest(floor(ua), 0) <= least(floor(ub), n_cols - 1) "
        "AND floor(least(va, vb)) <= n_rows - 1 AND floor(greatest(va, vb)) >= 0"
    )
    s = s.selectExpr(*k, "n_rows", "ua", "ub", "va", "vb",
                     "explode(sequence(greatest(floor(ua), 0), least(floor(ub), n_cols - 1))) AS c")
    s = s.selectExpr(
        *k, "n_rows", "ua", "ub", "va", "vb", "c",
        "ub = ua AS vertical",
        "ub < c + 1 AS hi_in",
        "CASE WHEN greatest(CAST(c AS DOUBLE), ua) = ua THEN va "
        "ELSE va + try_divide(vb - va, ub - ua) * (greatest(CAST(c AS DOUBLE), ua) - ua) END AS vl",
        "CASE WHEN ub < c + 1 THEN vb ELSE va + try_divide(vb - va, ub - ua) * (c + 1 - ua) END AS vh",
    )
    s = s.selectExpr(
        *k, "n_rows", "c",
        "CASE WHEN vertical THEN floor(least(va, vb)) WHEN hi_in THEN floor(least(vl, vh)) "
        "WHEN vh > vl THEN floor(vl) ELSE floor(vh) END AS r_min",
        "CASE WHEN vertical THEN floor(greatest(va, vb)) WHEN hi_in THEN floor(greatest(vl, vh)) "
        "WHEN vh > vl THEN ceil(vh) - 1 ELSE floor(vl) END AS r_max",
    ).where("greatest(r_min, 0) <= least(r_max, n_rows - 1)")
    return s.selectExpr(
        *k, "explode(sequence(CAST(greatest(r_min, 0) AS INT), CAST(least(r_max, n_rows - 1) AS INT))) AS r",
        "CAST(c AS INT) AS c",
    )


def line_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All-touched cells of line geometries: (keys..., r, c), one row per touch."""
    return segment_cells(_grid_segments(df, keys), keys)


def polygon_interior_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells whose centre lies inside the polygon by the even-odd rule over all rings.

    An edge crosses the centre line of row r when min v <= r + 0.5 < max v; the crossings
    of one (feature, row), sorted, pair up into runs [a, b) of centres c + 0.5 that are
    inside, that is columns ceil(a - 0.5) .. ceil(b - 0.5) - 1.
    """
    k = list(keys)
    segs = _grid_segments(df, keys).where(
        "v1 != v2 AND greatest(ceil(least(v1, v2) - 0.5), 0) <= least(ceil(greatest(v1, v2) - 0.5) - 1, n_rows - 1)"
    )
    cross = segs.selectExpr(
        *k, "n_cols", "u1", "v1", "u2", "v2",
        "explode(sequence(greatest(ceil(least(v1, v2) - 0.5), 0), least(ceil(greatest(v1, v2) - 0.5) - 1, n_rows - 1))) AS r",
    ).selectExpr(*k, "n_cols", "r", "u1 + try_divide((r + 0.5 - v1) * (u2 - u1), v2 - v1) AS u")
    rows = cross.groupBy(*k, "n_cols", "r").agg(F.sort_array(F.collect_list("u")).alias("_u"))
    spans = rows.where("size(_u) >= 2").selectExpr(
        *k, "n_cols", "r",
        "explode(transform(sequence(0, CAST(floor(size(_u) / 2) AS INT) - 1), "
        "i -> named_struct('a', _u[2 * i], 'b', _u[2 * i + 1]))) AS span",
    ).where("greatest(ceil(span.a - 0.5), 0) <= least(ceil(span.b - 0.5) - 1, n_cols - 1)")
    return spans.selectExpr(
        *k, "CAST(r AS INT) AS r",
        "explode(sequence(CAST(greatest(ceil(span.a - 0.5), 0) AS INT), CAST(least(ceil(span.b - 0.5) - 1, n_cols - 1) AS INT))) AS c",
    )


def polygon_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells a polygon touches: its boundary cells and the cells whose centre is inside."""
    return line_cells(df, keys).unionByName(polygon_interior_cells(df, keys)).distinct()


def merged_runs(lows: str, highs: str) -> str:
    """SQL for the union of the runs from ``lows`` to ``highs`` (columns with arrays, each sorted by itself) as array<struct<low, high>>.

    At the n-th low, n runs began before. If the n-th high lies before it and does not touch, all of them have ended,
    so a new run of the union begins.
    """
    first = f"filter({lows}, (x, i) -> i = 0 OR x > {highs}[greatest(i - 1, 0)] + 1)"
    last = f"filter({highs}, (x, i) -> i = size({highs}) - 1 OR {lows}[least(i + 1, size({highs}) - 1)] > x + 1)"
    return f"zip_with({first}, {last}, (low, high) -> struct(low, high))"


def buffer_cells(cells: DataFrame, bounds: DataFrame, k: int, keys: Sequence[str] = ("scene_id",)) -> DataFrame:
    """Every grid cell within Chebyshev distance ``k`` of a cell, inside the grid, once.

    ``bounds`` has scene_id, n_rows and n_cols; ``keys`` are the grouping columns that the
    result stays distinct within (scene_id, plus for example a road class).

    The cells of a grid row become runs, widened and merged, and only these are copied to the ``k`` rows on
    either side, so what is shuffled does not grow with the number of cells that a cell reaches.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    grids = bounds.select("scene_id", F.col("n_rows").alias("_nr"), F.col("n_cols").alias("_nc"))
    rows = cells.groupBy(*keys, "r").agg(F.sort_array(F.collect_set("c")).alias("_c"))
    widened = rows.selectExpr(*keys, "r", f"transform(_c, c -> c - {k}) AS _low", f"transform(_c, c -> c + {k}) AS _high")
    runs = widened.selectExpr(*keys, "r", f"{merged_runs('_low', '_high')} AS _runs").join(grids, "scene_id")
    copied = runs.selectExpr(*keys, f"explode(sequence(greatest(r - {k}, 0), least(r + {k}, _nr - 1))) AS r", "_nc", "_runs")
    met = copied.groupBy(*keys, "r", "_nc").agg(F.flatten(F.collect_list("_runs")).alias("_runs"))
    ordered = met.selectExpr(*keys, "r", "_nc", "sort_array(_runs.low) AS _low", "sort_array(_runs.high) AS _high")
    spans = ordered.selectExpr(*keys, "r", "_nc", f"explode({merged_runs('_low', '_high')}) AS _run")
    return spans.selectExpr(*keys, "CAST(r AS INT) AS r", "explode(sequence(greatest(_run.low, 0), least(_run.high, _nc - 1))) AS c").select(
        *keys, "r", F.col("c").cast("int")
    )
