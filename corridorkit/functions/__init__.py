"""Column expressions: calibration, coordinate transforms, geometry helpers."""
