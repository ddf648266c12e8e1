"""Band images, Shapefiles and the path from both to the feature table as CSV, on files made here."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corridorkit.operators import corridor
from corridorkit.plans import delivery
from corridorkit.sources import band_images, shapefiles
from tests.files import UTM33N, WGS84, shapefile, tiff

FILES = "path string, content binary"


def image(scene: str, band: str, content: bytes | None, ext: str = "TIF") -> tuple[str, bytes | None]:
    return f"delivery/{scene}/{scene}_SR_{band}.{ext}", content


def pixels_of(runs) -> dict[tuple, int]:
    return {(r.scene_id, r.band, r.r, r.c + i): v for r in runs.collect() for i, v in enumerate(r["values"])}


def test_every_layout_gives_the_same_pixels(spark):
    values = np.random.default_rng(1).integers(0, 65536, (37, 21)).astype(np.uint16)
    layouts = list(itertools.product("<>", (False, True), (1, 2), (None, 16), (False, True)))
    rows = [image("S", f"B{n}", tiff(values, order=o, deflate=d, predictor=p, tile=t, centre=c, directory_last=c)) for n, (o, d, p, t, c) in enumerate(layouts)]
    files = spark.createDataFrame([*rows, rows[3], rows[8]], FILES)  # two rows repeat
    whole, damaged = band_images.whole_images(band_images.read_band_images(files))
    found = pixels_of(whole)
    assert damaged.isEmpty() and len(found) == len(layouts) * values.size
    assert all(found["S", f"B{n}", r, c] == values[r, c] for n in range(len(layouts)) for r in range(37) for c in range(21))
    assert whole.count() == sum(37 * (2 if t else 1) for *_, t, _ in layouts)  # no repeated rows
    (grid,) = band_images.read_grids(files).collect()
    assert grid.asDict() == {
        "scene_id": "S", "epsg": 32633, "x0": 500_010.0, "y0": 4_000_020.0, "dx": 30.0, "dy": -30.0, "n_cols": 21, "n_rows": 37, "n_images": 32, "ok": True, "reason": None
    }


def test_damaged_images_are_set_aside(spark):
    values = np.arange(60, dtype=np.uint16).reshape(10, 6)
    good, packed = tiff(values), tiff(values, deflate=True)
    broken = packed[:-20] + bytes(20)
    damaged = {"B2": good[:-7], "B3": broken, "B4": tiff(values)[:150], "B5": b"<html>not found</html>", "B6": None, "B7": b"", "B8": b"II*\0", "B9": b"MM\0*\xff\xff\xff\xff"}
    files = spark.createDataFrame([image("S", "B1", good, "tif"), *[image("S", b, c) for b, c in damaged.items()], ("delivery/S/S_MTL.txt", b"II*\0"), ("delivery/S/S_QA_PIXEL.TIF", good)], FILES)
    whole, bad = band_images.whole_images(band_images.read_band_images(files))
    assert {k[1] for k in pixels_of(whole)} == {"B1"}
    assert {r.band for r in bad.collect()} == {"B2", "B3"}  # the others hold no directory that lists pixel data
    (grid,) = band_images.read_grids(files).collect()
    assert (grid.n_images, grid.ok) == (3, True)  # headers of B1, B2 and B3 are whole
    assert band_images.read_grids(files.limit(0)).count() == 0 and band_images.read_band_images(files.limit(0)).count() == 0


def test_scenes_whose_bands_differ_are_rejected(spark):
    values = np.ones((4, 5), np.uint16)
    files = [image("moved", "B1", tiff(values)), image("moved", "B2", tiff(values, x0=500_010.002)), image("near", "B1", tiff(values)), image("near", "B2", tiff(values, x0=500_010.0005))]
    files += [image("size", "B1", tiff(values)), image("size", "B2", tiff(values[:3])), image("crs", "B1", tiff(values)), image("crs", "B2", tiff(values, epsg=32634))]
    files += [image("none", "B1", None), image("none", "B2", tiff(values, epsg=None)), image("first", "B1", tiff(values)), image("first", "B1", tiff(values[:2]), "tif")]
    reasons = {r.scene_id: r.reason for r in band_images.read_grids(spark.createDataFrame(files, FILES)).collect()}
    assert reasons == {"moved": "disagree", "near": None, "size": "disagree", "crs": "disagree", "none": "unreadable", "first": None}


def test_shapefiles_with_their_attributes(spark, monkeypatch):
    monkeypatch.setattr(shapefiles, "RECORDS", 2)
    lines = [[[(0, 1), (2, 3)]], None, [[(1, 1), (2, 2), (3, 1)], [(5, 5), (6, 6)]], [[(9, 9), (8, 8)]], [[(7, 7), (8, 8)]]]
    fields = {"OSM_ID": ("N", 9), "name": ("C", 20)}
    rows = [(5, "Größe"), (6, ""), ("*********", "***"), (8, "gone"), ("", "last")]
    square, hole = [(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)], [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
    other = [(20, 0), (20, 9), (29, 9), (20, 0)]
    files = shapefile("roads_a", 3, lines, fields, rows, deleted=(3,), encoding="latin-1", prj=WGS84) + shapefile("roads_b", 3, lines[:1], fields, rows[:1], prj=None)
    files += shapefile("zones", 5, [[square, hole], [square, other]], {"Road": ("N", 9)}, [(1,), (0,)]) + shapefile("empty", 3, [], fields, [])
    files += [("vectors/bare/bare.shp", b"x"), files[0]]
    found = {(r.layer, r.record): r for r in shapefiles.read_shapefiles(spark.createDataFrame(files, FILES)).collect()}
    assert sorted(found) == [("roads_a", 0), ("roads_a", 1), ("roads_a", 2), ("roads_a", 4), ("roads_b", 0), ("zones", 0), ("zones", 1)]
    assert found["roads_a", 0].attributes == {"osm_id": "5", "name": "Größe"} and found["roads_b", 0].attributes["name"] == "Größe"
    assert found["roads_a", 2].attributes == {"osm_id": None, "name": "***"} and found["roads_a", 4].attributes == {"osm_id": None, "name": "last"}
    assert [found["roads_a", k].kind for k in (0, 1, 2)] == ["LineString", None, "MultiLineString"] and found["roads_a", 1].parts is None
    assert [[tuple(p) for p in part] for part in found["roads_a", 2].parts] == lines[2] and [tuple(p) for p in found["roads_a", 4].parts[0]] == lines[4][0]
    assert [found[k].epsg for k in (("roads_a", 0), ("roads_b", 0), ("zones", 0))] == [4326, None, 32633]
    assert [found["zones", k].kind for k in (0, 1)] == ["Polygon", "MultiPolygon"]


@pytest.mark.parametrize(
    "text, code",
    [
        (UTM33N, 32633), (UTM33N.replace("False_Northing\",0.0", "False_Northing\",10000000.0"), 32733), (UTM33N.replace("0.9996", "1.0"), None), (UTM33N.replace("15.0", "16.0"), None),
        (UTM33N.replace("D_WGS_1984", "D_ETRS_1989"), None), (f'PROJCS["x",{WGS84},PROJECTION["Mercator_Auxiliary_Sphere"]]', 3857), ("", None), (None, None),
    ],
)
def test_crs_descriptions(spark, text, code):
    assert spark.createDataFrame([(text,)], "prj string").select(shapefiles.epsg_of(F.col("prj"))).first()[0] == code


def delivered(spark, scenes: list[str]):
    """Scenes of 8 by 8 cells with a road through row 3 and two zones over its end, the later one without a road."""
    base = np.arange(64, dtype=np.uint16).reshape(8, 8)
    bands = ("B1", "B2", "B3", "B4", "B5", "B6", "B10")
    values = {b: base + 10_000 + 100 * n for n, b in enumerate(bands)}
    blank = {b: np.where((base == 20) & (b != "B10"), 7272, v).astype(np.uint16) for b, v in values.items()}
    images = [image(s, b, tiff(blank[b], tile=16 if b == "B2" else None)) for s in scenes for b in bands]
    images += [image(s, "B7", tiff(base)[:-9]) for s in scenes]  # cut short: the band stays empty

    def at(u: float, v: float) -> tuple[float, float]:
        return 500_010.0 + 30 * u, 4_000_020.0 - 30 * v

    def box(a: float, b: float, c: float, d: float) -> list:
        return [[at(a, b), at(c, b), at(c, d), at(a, d), at(a, b)]]

    road = [[[at(2.5, 3.5), at(5.5, 3.5)]], [[at(50, 50), at(60, 60)]]]
    vectors = shapefile("roads", 3, road, {"osm_id": ("N", 5)}, [(1,), (2,)])
    vectors += shapefile("zones_a", 5, [box(4.1, 2.1, 5.9, 2.9)], {"Id": ("N", 5), "Road": ("N", 5)}, [(9, 1)])
    vectors += shapefile("zones_b", 5, [box(5.1, 2.1, 5.9, 4.9), box(5.1, 4.1, 5.9, 4.9)], {"Id": ("N", 5), "Road": ("N", 5)}, [(2, 0), (1, 1)])
    expected = {}
    for r, c in itertools.product((2, 3, 4), range(1, 7)):
        if 8 * r + c != 20:
            label = 0 if c == 5 else 1 if (r, c) == (2, 4) else -1
            expected[r, c] = ([int(values[b][r, c]) for b in bands], label)
    return spark.createDataFrame(images, FILES), spark.createDataFrame(vectors, FILES), expected


def test_every_band_is_sampled_at_its_own_cell(spark):
    images, vectors, expected = delivered(spark, ["S1"])
    scenes = delivery.delivered_scenes(band_images.read_grids(images))
    pixels = band_images.as_pixels(band_images.whole_images(band_images.read_band_images(images))[0], F.timestamp_seconds(F.lit(0)))
    sampled = corridor.sample_bands(pixels, delivery.delivered_roads(shapefiles.read_shapefiles(vectors)), scenes)
    found = {(r.r, r.c): [r[f"dn_{b}"] for b in ("b1", "b2", "b3", "b4", "b5", "b6", "b10", "b7")] for r in sampled.collect()}
    assert set(found) == {*expected, (2, 4)} and all(found[k] == [*dns, None] for k, (dns, _) in expected.items())
    plan = sampled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 2  # by tile where pixels are scanned, then by cell


def test_from_files_to_csv_and_on_after_a_break(spark, tmp_path):
    images, vectors, expected = delivered(spark, ["S1", "S2"])
    out = str(tmp_path / "features")
    first = images.where("path LIKE '%S1%'")
    assert delivery.export_feature_csv(first, vectors, out).count() == len(expected)
    written = {p: os.path.getmtime(p) for p in map(str, (tmp_path / "features" / "csv").rglob("*.csv"))}
    begun = tmp_path / "features" / "csv" / "run=broken" / "scene_id=S2"  # what a run leaves that broke off
    begun.mkdir(parents=True)
    (begun / "part-0.csv").write_text("osm_rds_idx_x,osm_rds_idx_y,b1,b2,b3,b4,b5,b6,b7,b10,label\n0,0,1,1,1,1,1,1,1,1,1\n")
    rows = delivery.export_feature_csv(images, vectors, out).collect()
    assert all(os.path.getmtime(p) == t for p, t in written.items()) and len(written) >= 1
    assert sorted((r.scene_id, r.osm_rds_idx_x, r.osm_rds_idx_y) for r in rows) == sorted((s, *k) for s in ("S1", "S2") for k in expected)
    for row in rows:
        dns, label = expected[row.osm_rds_idx_x, row.osm_rds_idx_y]
        assert [row.b1, row.b2, row.b3, row.b4, row.b5, row.b6] == pytest.approx([dn * 2.75e-5 - 0.2 for dn in dns[:6]])
        assert row.b7 is None and row.b10 == pytest.approx(dns[6] * 0.00341802 + 149) and row.label == label
    assert delivery.export_feature_csv(images.limit(0), vectors, str(tmp_path / "none")).count() == 0


def test_roads_are_written_as_shapefiles_in_the_crs_of_each_scene(spark, tmp_path):
    grid = np.ones((40, 50), np.uint16)
    images = [image(s, "B1", tiff(grid, epsg=e)) for s, e in (("north", 32633), ("east", 32634), ("flat", 3857))]
    inside, beside = [(500_100.0, 4_000_000.0), (500_200.5, 3_999_900.0), (500_300.0, 3_999_800.25)], [(900_000.0, 4_000_000.0), (900_100.0, 4_000_000.0)]
    split = [inside[:2], [(500_400.0, 3_999_000.0), (500_500.0, 3_999_100.0)]]
    field = {"name": ("C", 8)}
    vectors = [
        *shapefile("b", 3, [[inside], None, [beside], split, [inside], [inside[:1]]], field, [("é",)] * 6, deleted=(4,), encoding="latin-1"),
        *shapefile("a", 3, [[inside[::-1]]], field, [("x",)]),
        *shapefile("nowhere", 3, [[inside]], field, [("x",)], prj=None),
        *shapefile("zones", 5, [[[*inside, inside[0]]]], field, [("x",)]),
    ]
    images, vectors = spark.createDataFrame(images + images[:1], FILES), spark.createDataFrame(vectors + vectors[:2], FILES)
    expected = [("north", 0, 32633, [inside[::-1]]), ("north", 1, 32633, [inside]), ("north", 2, 32633, split)]
    rows = lambda df: sorted((r.scene_id, r.id, r.epsg, [[(p.x, p.y) for p in part] for part in r.parts]) for r in df.collect())
    out = str(tmp_path / "out")
    assert rows(delivery.export_aligned_roads(images.where("path NOT LIKE '%/east/%'"), vectors, out)) == expected
    assert [(r.layer, r.reason) for r in spark.read.parquet(f"{out}/rejected_layers").collect()] == [("nowhere", "no supported crs")]
    shp = tmp_path / "out/layers/north/north.shp"
    before, content = shp.stat().st_mtime_ns, shp.read_bytes()
    assert len(content) == 2 * int.from_bytes(content[24:28], "big")
    # The next delivery brings a scene in another zone, where none of these roads lie; the finished one is left alone.
    assert rows(delivery.export_aligned_roads(images, vectors, out)) == expected and shp.stat().st_mtime_ns == before
    assert (tmp_path / "out/layers/east/east.shp").stat().st_size == 100
    # Without its .shp file, which is named last, a layer counts as broken off and is written again.
    shp.unlink()
    assert rows(delivery.export_aligned_roads(images, vectors, out)) == expected and shp.read_bytes() == content
    assert delivery.export_aligned_roads(images.limit(0), vectors.limit(0), str(tmp_path / "none")).count() == 0
