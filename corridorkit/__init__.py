"""corridorkit: road-corridor pixel classification as Spark jobs.

Scene grids, band pixels, road lines and training zones come in as DataFrames.  The
library validates them, puts roads into each scene's grid CRS, rasterizes roads and zones
into grid cells, widens roads into corridors, samples calibrated band values along them and
trains and compares pixel classifiers on the resulting feature table.
"""

__all__ = ["session"]
