"""Landsat Collection 2 Level-2 scaling of digital numbers (DN).

Surface reflectance bands B1..B7: reflectance = DN * 2.75e-5 - 0.2, floored at 0 (values
above 1 are kept).  Surface temperature band B10: kelvin = DN * 0.00341802 + 149, never
floored, so a blank DN of 0 reads as 149 K.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gain and offset of the surface reflectance bands and of the surface temperature band.
REFLECTANCE_GAIN = 2.75e-5
REFLECTANCE_OFFSET = -0.2
THERMAL_GAIN = 0.00341802
THERMAL_OFFSET = 149.0

REFLECTIVE_BANDS = ("B1", "B2", "B3", "B4", "B5", "B6", "B7")
THERMAL_BAND = "B10"
FEATURE_BANDS = REFLECTIVE_BANDS + (THERMAL_BAND,)

# Smallest DN whose reflectance is above zero: 7272 * 2.75e-5 < 0.2 <= 7273 * 2.75e-5.
FIRST_POSITIVE_DN = 7273

# Valid DN range of the unsigned 16-bit band images.
DN_MIN = 0
DN_MAX = 65535


def floor_at_zero(x: Column) -> Column:
    """Negative values become 0.0; null stays null (unlike ``greatest``)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def reflectance(dn: Column) -> Column:
    """Floored surface reflectance of a reflective band DN."""
    return floor_at_zero(dn * F.lit(REFLECTANCE_GAIN) + F.lit(REFLECTANCE_OFFSET))


def temperature(dn: Column) -> Column:
    """Surface temperature in kelvin of a thermal band DN."""
    return dn * F.lit(THERMAL_GAIN) + F.lit(THERMAL_OFFSET)


def calibrate(band: Column, dn: Column) -> Column:
    """Calibrated value of ``dn`` for the band named in ``band`` (null for other bands)."""
    return (
        F.when(band == THERMAL_BAND, temperature(dn))
        .when(band.isin(*REFLECTIVE_BANDS), reflectance(dn))
    )


def valid_dn(dn: Column) -> Column:
    return dn.isNotNull() & dn.between(DN_MIN, DN_MAX)
