"""File sinks and sources: CSV feature table round trip and GeoTIFF tiles read back by hand."""

from __future__ import annotations

import glob
import struct

import numpy as np
import pytest

from corridorkit.sources import feature_table, rasters
from corridorkit.sources.shared_files import file_system, new_file, shared_uri
from corridorkit.sources.tables import read_table


def test_feature_csv_round_trip(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/sf0.01", "pixel_samples")
    raw.write.option("header", "true").csv(str(tmp_path / "csv"))
    back = feature_table.read_feature_csv(spark, str(tmp_path / "csv"))
    a = feature_table.load_feature_table(raw)
    b = feature_table.load_feature_table(back)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _read_tiff(path):
    files, name = file_system(path)
    data = files.open_input_file(name).read()
    assert data[:4] == b"II*\x00"
    (ifd,) = struct.unpack_from("<I", data, 4)
    (n,) = struct.unpack_from("<H", data, ifd)
    tags = {}
    for i in range(n):
        tag, typ, count, value = struct.unpack_from("<HHII", data, ifd + 2 + 12 * i)
        if typ == 3 and count == 1:
            value &= 0xFFFF
        tags[tag] = (typ, count, value)
    w, h = tags[256][2], tags[257][2]
    offset, size = tags[273][2], tags[279][2]
    arr = np.frombuffer(data[offset:offset + size], dtype="<i2").reshape(h, w)
    return tags, arr


def test_label_raster_tiles_hold_the_cells(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    manifest = rasters.export_label_rasters(
        read_table(spark, folder, "roads"), read_table(spark, folder, "scenes"), read_table(spark, folder, "zones"),
        str(tmp_path / "tiles"),
    ).collect()
    assert manifest
    for m in manifest:
        tags, arr = _read_tiff(m.path)
        assert tags[258][2] == 16 and tags[339][2] == 2  # 16-bit signed samples
        assert arr.shape == (m.height, m.width)
        assert int((arr != rasters.NODATA).sum()) == m.cells
        if m.layer == "road_mask":
            assert set(np.unique(arr)) <= {rasters.NODATA, rasters.ROAD_VALUE}
    assert len(glob.glob(str(tmp_path / "tiles" / "*" / "*" / "*.tif"))) == len(manifest)


def test_files_get_their_name_once_they_are_whole(spark, tmp_path):
    uri = shared_uri(spark, f"{tmp_path}/a b/x.bin")
    assert uri.startswith("file:")  # the default file system of a local session
    for content in (b"first", b"second"):  # a task that runs again replaces its file
        with new_file(uri) as out:
            out.write(content)
        assert [(p.name, p.read_bytes()) for p in (tmp_path / "a b").iterdir()] == [("x.bin", content)]
    with pytest.raises(ValueError), new_file(uri) as out:
        out.write(b"part of")
        raise ValueError("a lost task")
    assert [(p.name, p.read_bytes()) for p in (tmp_path / "a b").iterdir()] == [("x.bin", b"second")]
