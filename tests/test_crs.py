"""Coordinate transforms: known values, round trips and the identity case."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from corridorkit.functions import crs

# Made-up test points: longitude, latitude, UTM zone EPSG code.
POINTS = [
    (146.86, -37.74, 32755),
    (-79.3871, 43.6426, 32617),
    (3.0, 0.0, 32631),
    (3.0, 60.0, 32631),
    (9.0, 80.0, 32631),
    (-0.5, 45.0, 32631),
    (-177.2, -84.0, 32701),
]


def _frame(spark):
    return spark.createDataFrame(POINTS, "lon double, lat double, z int")


def test_round_trip_through_utm_and_mercator(spark):
    df = _frame(spark).withColumn("u", crs.transform_xy("lon", "lat", "4326", "z"))
    df = df.withColumn("g", crs.transform_xy("u.x", "u.y", "z", "4326"))
    df = df.withColumn("m", crs.transform_xy("lon", "lat", "4326", "3857"))
    df = df.withColumn("mu", crs.transform_xy("m.x", "m.y", "3857", "z"))
    for r in df.collect():
        # 1e-8 degrees is about 1 mm
        assert abs(r.g.x - r.lon) < 1e-8 and abs(r.g.y - r.lat) < 1e-8
        assert abs(r.mu.x - r.u.x) < 1e-3 and abs(r.mu.y - r.u.y) < 1e-3


def test_central_meridian_northing_is_scaled_meridian_arc(spark):
    a, f = crs.WGS84_A, crs.WGS84_F
    e2 = f * (2 - f)
    for lat in (0.0, 30.0, 60.0):
        phi = np.linspace(0.0, math.radians(lat), 400001)
        arc = np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5, phi)
        row = spark.range(1).select(crs.transform_xy("3.0D", f"{lat}D", "4326", "32631").alias("u")).first()
        assert abs(row.u.x - 500000.0) < 1e-6
        assert abs(row.u.y - crs.UTM_K0 * arc) < 1e-3


def test_southern_false_northing_and_identity(spark):
    row = spark.range(1).select(
        crs.transform_xy("-3.0D", "-0.000001D", "4326", "32730").alias("s"),
        crs.transform_xy("123.456D", "7.0D", "32633", "32633").alias("same"),
    ).first()
    assert 9_999_000 < row.s.y < 10_000_000
    assert row.same.x == 123.456 and row.same.y == 7.0


def test_transform_parts_keeps_structure(spark):
    parts = [[{"x": 10.0, "y": 50.0}, {"x": 10.1, "y": 50.1}], [{"x": 10.2, "y": 50.2}]]
    df = spark.createDataFrame([(parts, 4326)], "parts array<array<struct<x:double,y:double>>>, epsg int")
    out = df.select(crs.transform_parts("parts", "epsg", "32632").alias("p")).first().p
    assert [len(p) for p in out] == [2, 1]
    assert 400_000 < out[0][0].x < 600_000
