"""Rasterization against brute-force geometry on small made-up grids."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from corridorkit.operators.rasterize import buffer_cells, line_cells, polygon_cells

# A made-up 6 x 5 grid with 10 m cells, origin at (1000, 2000), rows growing southwards.
GRID = dict(x0=1000.0, y0=2000.0, dx=10.0, dy=-10.0, n_cols=6, n_rows=5)


def _to_grid(x, y):
    return (x - GRID["x0"]) / GRID["dx"], (y - GRID["y0"]) / GRID["dy"]


def _touches(seg, r, c) -> bool:
    """Closed segment (grid units) shares a point with the half-open cell [c,c+1) x [r,r+1)."""
    (u1, v1), (u2, v2) = seg
    t0, t1 = 0.0, 1.0
    du, dv = u2 - u1, v2 - v1
    for p, q in ((-du, u1 - c), (du, c + 1 - u1), (-dv, v1 - r), (dv, r + 1 - v1)):
        if p == 0:
            if q < 0:
                return False
        else:
            t = q / p
            if p < 0:
                t0 = max(t0, t)
            else:
                t1 = min(t1, t)
    if t0 > t1:
        return False
    ua, ub = u1 + t0 * du, u1 + t1 * du
    va, vb = v1 + t0 * dv, v1 + t1 * dv
    on_right = ua == c + 1 and ub == c + 1
    on_bottom = va == r + 1 and vb == r + 1
    return not (on_right or on_bottom)


def _brute_line(parts):
    cells = set()
    for part in parts:
        g = [_to_grid(x, y) for x, y in part]
        for a, b in zip(g, g[1:]):
            for r, c in itertools.product(range(GRID["n_rows"]), range(GRID["n_cols"])):
                if _touches((a, b), r, c):
                    cells.add((r, c))
    return cells


def _inside(rings, u, v) -> bool:
    inside = False
    for ring in rings:
        g = [_to_grid(x, y) for x, y in ring]
        for (u1, v1), (u2, v2) in zip(g, g[1:] + g[:1]):
            if (v1 <= v) != (v2 <= v):
                cross = u1 + (v - v1) * (u2 - u1) / (v2 - v1)
                if cross <= u:
                    inside = not inside
    return inside


def _brute_polygon(rings):
    cells = _brute_line([list(r) + [r[0]] for r in rings])
    for r, c in itertools.product(range(GRID["n_rows"]), range(GRID["n_cols"])):
        if _inside(rings, c + 0.5, r + 0.5):
            cells.add((r, c))
    return cells


def _frame(spark, geoms):
    rows = [
        {"scene_id": "S", "feature_id": i, "parts": [[{"x": x, "y": y} for x, y in part] for part in parts], **GRID}
        for i, parts in enumerate(geoms)
    ]
    schema = (
        "scene_id string, feature_id long, parts array<array<struct<x:double,y:double>>>, "
        "x0 double, y0 double, dx double, dy double, n_cols int, n_rows int"
    )
    return spark.createDataFrame(rows, schema)


# Made-up lines: diagonal, vertical, along a cell edge, through a corner, a single point,
# leaving the grid, wholly outside, and a two-part line.
LINES = [
    [[(1001.0, 1999.0), (1047.0, 1962.0)]],
    [[(1025.0, 1999.0), (1025.0, 1955.0)]],
    [[(1003.0, 1980.0), (1038.0, 1980.0)]],
    [[(1000.0, 2000.0), (1020.0, 1980.0), (1040.0, 1990.0)]],
    [[(1012.0, 1988.0), (1012.0, 1988.0)]],
    [[(990.0, 1995.0), (1080.0, 1940.0)]],
    [[(2000.0, 3000.0), (2100.0, 3100.0)]],
    [[(1001.0, 1961.0), (1009.0, 1969.0)], [(1051.0, 1999.0), (1059.0, 1991.0)]],
    [[(1060.0, 1950.0), (1000.0, 2000.0)]],
]


def test_line_cells_match_brute_force(spark):
    got = line_cells(_frame(spark, LINES), ["scene_id", "feature_id"]).distinct().collect()
    by_feature = {}
    for row in got:
        by_feature.setdefault(row["feature_id"], set()).add((row["r"], row["c"]))
    for i, parts in enumerate(LINES):
        assert by_feature.get(i, set()) == _brute_line(parts), i


def test_reversing_a_line_changes_nothing(spark):
    reversed_lines = [[list(reversed(p)) for p in parts] for parts in LINES]
    a = line_cells(_frame(spark, LINES), ["feature_id"]).distinct()
    b = line_cells(_frame(spark, reversed_lines), ["feature_id"]).distinct()
    assert sorted(a.collect()) == sorted(b.collect())


# Made-up polygons: concave, square with a hole, two outer rings, and one leaving the grid.
POLYGONS = [
    [[(1002.0, 1998.0), (1048.0, 1998.0), (1048.0, 1955.0), (1030.0, 1975.0), (1002.0, 1955.0)]],
    [[(1001.0, 1999.0), (1059.0, 1999.0), (1059.0, 1951.0), (1001.0, 1951.0)],
     [(1015.0, 1985.0), (1015.0, 1965.0), (1045.0, 1965.0), (1045.0, 1985.0)]],
    [[(1001.0, 1999.0), (1019.0, 1999.0), (1019.0, 1981.0)], [(1031.0, 1969.0), (1059.0, 1969.0), (1059.0, 1951.0)]],
    [[(980.0, 2010.0), (1033.0, 2010.0), (1033.0, 1977.0), (980.0, 1977.0)]],
]


def test_polygon_cells_match_brute_force(spark):
    geoms = [[list(r) + [r[0]] for r in rings] for rings in POLYGONS]
    got = polygon_cells(_frame(spark, geoms), ["scene_id", "feature_id"]).collect()
    by_feature = {}
    for row in got:
        by_feature.setdefault(row["feature_id"], set()).add((row["r"], row["c"]))
    for i, rings in enumerate(POLYGONS):
        assert by_feature.get(i, set()) == _brute_polygon(rings), i


def _cells(spark, pairs):
    return spark.createDataFrame([("S", r, c) for r, c in pairs], "scene_id string, r int, c int")


def test_buffer_laws(spark):
    bounds = spark.createDataFrame([("S", GRID["n_rows"], GRID["n_cols"])], "scene_id string, n_rows int, n_cols int")
    seed = _cells(spark, [(0, 0), (2, 3), (4, 5), (2, 4)])
    as_set = lambda df: {(r["r"], r["c"]) for r in df.collect()}
    one = buffer_cells(seed, bounds, 1)
    assert as_set(buffer_cells(seed, bounds, 0)) == as_set(seed)
    assert as_set(seed) <= as_set(one)
    assert as_set(buffer_cells(one, bounds, 1)) == as_set(buffer_cells(seed, bounds, 2))
    expected = {
        (r, c)
        for r, c in itertools.product(range(GRID["n_rows"]), range(GRID["n_cols"]))
        if any(max(abs(r - r0), abs(c - c0)) <= 1 for r0, c0 in as_set(seed))
    }
    assert as_set(one) == expected
    assert one.count() == one.select("r", "c").distinct().count()


def test_widened_cells_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    size = {"a": (30, 41), "b": (9, 3)}
    cells = {(s, kind, int(draw.integers(h)), int(draw.integers(w))) for s, (h, w) in size.items() for kind in ("path", None) for _ in range(18)}
    table = spark.createDataFrame(sorted(cells, key=str), "scene_id string, highway string, r int, c int")
    bounds = spark.createDataFrame([(s, *hw) for s, hw in size.items()], "scene_id string, n_rows int, n_cols int")
    for k in (0, 1, 2, 3, 7, 20):
        near = {
            (s, kind, y, x) for s, kind, r, c in cells
            for y in range(max(r - k, 0), min(r + k + 1, size[s][0])) for x in range(max(c - k, 0), min(c + k + 1, size[s][1]))
        }
        found = [tuple(row) for row in buffer_cells(table, bounds, k, keys=("scene_id", "highway")).collect()]
        assert len(found) == len(near) and set(found) == near
