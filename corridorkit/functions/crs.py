"""Coordinate transforms between WGS 84 longitude/latitude, spherical Mercator and UTM.

Supported CRSs, by EPSG code:

* 4326: WGS 84 geographic, x = longitude and y = latitude in degrees;
* 3857: spherical Mercator on a sphere of radius 6378137 m;
* 32601..32660 and 32701..32760: WGS 84 UTM zones, north and south.

UTM uses Krüger's series for the transverse Mercator projection carried to sixth order in
the third flattening n (Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85, 2011), which is accurate far below a millimetre within a zone and stays well
below a millimetre several zones away from the central meridian.

Everything here builds Spark Column expressions, so transforms run inside the JVM on the
executors.  Per-vertex work on nested ``parts`` arrays is staged through a chain of
``transform`` calls so that each step's expression stays small and is evaluated once.
"""

from __future__ import annotations

import math
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid and the UTM constants: semi-major axis, flattening, scale on the central
# meridian, false easting and the false northing of southern zones.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0
# Radius of the sphere behind spherical (web) Mercator, EPSG:3857.
MERCATOR_RADIUS = 6378137.0

_N = WGS84_F / (2 - WGS84_F)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
# Rectifying radius A = a / (1 + n) * (1 + n^2/4 + n^4/64 + n^6/256).
_A = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
_K0A = UTM_K0 * _A


def _poly(coeffs: list[tuple[float, int]]) -> float:
    return sum(c * _N**p for c, p in coeffs)


# Krüger series coefficients to order n^6 (Karney 2011, eqs. 35 and 36 and the conformal
# latitude series): alpha for the forward map, beta for the inverse, delta from conformal
# to geodetic latitude.
_ALPHA = [
    _poly([(1 / 2, 1), (-2 / 3, 2), (5 / 16, 3), (41 / 180, 4), (-127 / 288, 5), (7891 / 37800, 6)]),
    _poly([(13 / 48, 2), (-3 / 5, 3), (557 / 1440, 4), (281 / 630, 5), (-1983433 / 1935360, 6)]),
    _poly([(61 / 240, 3), (-103 / 140, 4), (15061 / 26880, 5), (167603 / 181440, 6)]),
    _poly([(49561 / 161280, 4), (-179 / 168, 5), (6601661 / 7257600, 6)]),
    _poly([(34729 / 80640, 5), (-3418889 / 1995840, 6)]),
    _poly([(212378941 / 319334400, 6)]),
]
_BETA = [
    _poly([(1 / 2, 1), (-2 / 3, 2), (37 / 96, 3), (-1 / 360, 4), (-81 / 512, 5), (96199 / 604800, 6)]),
    _poly([(1 / 48, 2), (1 / 15, 3), (-437 / 1440, 4), (46 / 105, 5), (-1118711 / 3870720, 6)]),
    _poly([(17 / 480, 3), (-37 / 840, 4), (-209 / 4480, 5), (5569 / 90720, 6)]),
    _poly([(4397 / 161280, 4), (-11 / 504, 5), (-830251 / 7257600, 6)]),
    _poly([(4583 / 161280, 5), (-108847 / 3991680, 6)]),
    _poly([(20648693 / 638668800, 6)]),
]
_DELTA = [
    _poly([(2, 1), (-2 / 3, 2), (-2, 3), (116 / 45, 4), (26 / 45, 5), (-2854 / 675, 6)]),
    _poly([(7 / 3, 2), (-8 / 5, 3), (-227 / 45, 4), (2704 / 315, 5), (2323 / 945, 6)]),
    _poly([(56 / 15, 3), (-136 / 35, 4), (-1262 / 105, 5), (73814 / 2835, 6)]),
    _poly([(4279 / 630, 4), (-332 / 35, 5), (-399572 / 14175, 6)]),
    _poly([(4174 / 315, 5), (-144838 / 6237, 6)]),
    _poly([(601676 / 22275, 6)]),
]

GEOGRAPHIC = 4326
WEB_MERCATOR = 3857


def is_utm(epsg: Column) -> Column:
    """True for the WGS 84 UTM zones 32601..32660 (north) and 32701..32760 (south)."""
    return epsg.between(32601, 32660) | epsg.between(32701, 32760)


def is_supported(epsg: Column) -> Column:
    """True for every CRS this module can transform from and to."""
    return (epsg == GEOGRAPHIC) | (epsg == WEB_MERCATOR) | is_utm(epsg)


def is_supported_code(epsg: int) -> bool:
    return epsg in (GEOGRAPHIC, WEB_MERCATOR) or 32601 <= epsg <= 32660 or 32701 <= epsg <= 32760


# --- staged transforms, written as Spark SQL lambda bodies ------------------------------
# Each stage maps a struct ``p`` to a new struct, so every intermediate value is computed
# once and later stages refer to it by field.  Fields ox, oy (the input point) are carried
# through so the identity case can return the input unchanged.  The text is parsed once by
# Spark, which keeps plan construction cheap however large the series are.


def _d(v: float) -> str:
    """A double literal in Spark SQL."""
    return f"{v:.17g}D"


def _meridian(epsg: str) -> str:
    return f"radians(({epsg} % 100) * 6 - 183)"


def _northing0(epsg: str) -> str:
    return f"(CASE WHEN {epsg} >= 32701 THEN {_d(UTM_FALSE_NORTHING_SOUTH)} ELSE 0.0D END)"


def _atanh_sql(x: str) -> str:
    # atanh(x) = (log1p(x) - log1p(-x)) / 2, with no division that could raise under ANSI
    return f"((log1p({x}) - log1p(-({x}))) / 2.0D)"


def _struct(**fields: str) -> str:
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"


def _keep(*names: str) -> dict[str, str]:
    return {n: f"p.{n}" for n in names}


def _stages(src: str, dst: str) -> list[str]:
    k0a = _d(_K0A)
    inv_xi = "p.xi"
    inv_eta = "p.eta"
    for j, b in enumerate(_BETA, start=1):
        inv_xi += f" - {_d(b)} * sin({2 * j}.0D * p.xi) * cosh({2 * j}.0D * p.eta)"
        inv_eta += f" - {_d(b)} * cos({2 * j}.0D * p.xi) * sinh({2 * j}.0D * p.eta)"
    lat_series = "p.chi"
    for j, d in enumerate(_DELTA, start=1):
        lat_series += f" + {_d(d)} * sin({2 * j}.0D * p.chi)"
    fwd_xi = "p.a"
    fwd_eta = "p.b"
    for j, a in enumerate(_ALPHA, start=1):
        fwd_xi += f" + {_d(a)} * sin({2 * j}.0D * p.a) * cosh({2 * j}.0D * p.b)"
        fwd_eta += f" + {_d(a)} * cos({2 * j}.0D * p.a) * sinh({2 * j}.0D * p.b)"
    R = _d(MERCATOR_RADIUS)
    return [
        _struct(ox="p.x", oy="p.y"),
        _struct(
            **_keep("ox", "oy"),
            xi=f"(p.oy - {_northing0(src)}) / {k0a}",
            eta=f"(p.ox - {_d(UTM_FALSE_EASTING)}) / {k0a}",
        ),
        _struct(**_keep("ox", "oy"), a=inv_xi, b=inv_eta),
        _struct(**_keep("ox", "oy", "a", "b"), chi="asin(sin(p.a) / cosh(p.b))"),
        _struct(
            **_keep("ox", "oy"),
            lon=(
                f"CASE WHEN {src} = {GEOGRAPHIC} THEN radians(p.ox) "
                f"WHEN {src} = {WEB_MERCATOR} THEN p.ox / {R} "
                f"ELSE {_meridian(src)} + atan2(sinh(p.b), cos(p.a)) END"
            ),
            lat=(
                f"CASE WHEN {src} = {GEOGRAPHIC} THEN radians(p.oy) "
                f"WHEN {src} = {WEB_MERCATOR} THEN 2.0D * atan(exp(p.oy / {R})) - {_d(math.pi / 2)} "
                f"ELSE {lat_series} END"
            ),
        ),
        _struct(
            **_keep("ox", "oy", "lon", "lat"),
            t=f"sinh({_atanh_sql('sin(p.lat)')} - {_d(_E)} * {_atanh_sql(f'{_d(_E)} * sin(p.lat)')})",
            dl=f"p.lon - {_meridian(dst)}",
        ),
        _struct(
            **_keep("ox", "oy", "lon", "lat"),
            a="atan2(p.t, cos(p.dl))",
            b=_atanh_sql("sin(p.dl) / sqrt(1.0D + p.t * p.t)"),
        ),
        _struct(
            x=(
                f"CASE WHEN {src} = {dst} THEN p.ox WHEN {dst} = {GEOGRAPHIC} THEN degrees(p.lon) "
                f"WHEN {dst} = {WEB_MERCATOR} THEN {R} * p.lon "
                f"ELSE {_d(UTM_FALSE_EASTING)} + {k0a} * ({fwd_eta}) END"
            ),
            y=(
                f"CASE WHEN {src} = {dst} THEN p.oy WHEN {dst} = {GEOGRAPHIC} THEN degrees(p.lat) "
                f"WHEN {dst} = {WEB_MERCATOR} THEN {R} * ln(tan({_d(math.pi / 4)} + p.lat / 2.0D)) "
                f"ELSE {_northing0(dst)} + {k0a} * ({fwd_xi}) END"
            ),
        ),
    ]


def transform_points_sql(points: str, src: str, dst: str) -> str:
    """SQL text transforming ``array<struct<x, y>>`` from CRS ``src`` into ``dst``.

    ``src`` and ``dst`` are SQL expressions (column names or literal EPSG codes).
    """
    out = points
    for body in _stages(src, dst):
        out = f"transform({out}, p -> {body})"
    return out


def transform_parts_sql(parts: str, src: str, dst: str) -> str:
    """SQL text transforming ``array<array<struct<x, y>>>`` vertex by vertex."""
    out = parts
    for body in _stages(src, dst):
        out = f"transform({out}, part -> transform(part, p -> {body}))"
    return out


def transform_parts(parts: str, src: str, dst: str) -> Column:
    """Column transforming the parts column ``parts`` from CRS ``src`` into CRS ``dst``.

    Part and vertex order and counts are kept; a point already in the target CRS is
    returned exactly.
    """
    return F.expr(transform_parts_sql(parts, src, dst))


def transform_xy(x: str, y: str, src: str, dst: str) -> Column:
    """Transform one point given as two SQL expressions; returns struct<x, y>."""
    return F.expr(f"element_at({transform_points_sql(f'array(named_struct(\'x\', {x}, \'y\', {y}))', src, dst)}, 1)")
