"""DataFrame-to-DataFrame operators: validation, pixels, rasterization, corridors, metrics."""
