"""Every query with reference SQL returns the same rows as that SQL, at two scales."""

from __future__ import annotations

import pytest

from corridorkit.oracles import ORACLES
from corridorkit.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    cols, expected = duckdb_rows(folder, ORACLES[name])
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, expected, cols)
