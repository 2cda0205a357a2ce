"""Convert raw counts to reflectance, brightness temperature and the Enhanced Vegetation Index (EVI)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.grids import CLOUD, SHADOW

REFLECTANCE_SCALE = 10_000
_ZERO_CELSIUS_IN_KELVIN = 273.15
_ZERO_TOLERANCE = 1e-9


class BandCalibration(NamedTuple):
    """Calibration coefficients and saturation count for one band of one product."""

    gain: Column
    offset: Column
    divisor: Column
    k1: Column
    k2: Column
    max_count: Column


def mask_fill_value(pixel: Column, fill_count: Column | int = 0) -> Column:
    """Return the pixel value, or null if it is zero or equals ``fill_count``."""
    return F.when((pixel != 0) & (pixel != fill_count), pixel)


def apply_gain_offset(count: Column, calibration: BandCalibration) -> Column:
    """Apply the band's gain and offset to a raw count. For a thermal band, the result is the radiance."""
    return calibration.gain * count + calibration.offset


def reflectance(count: Column, calibration: BandCalibration) -> Column:
    """Convert a raw count to top-of-atmosphere reflectance."""
    return F.try_divide(apply_gain_offset(count, calibration), calibration.divisor)


def brightness_temperature_celsius(
    radiance: Column, calibration: BandCalibration
) -> Column:
    """Return the brightness temperature in degrees Celsius, or null if the radiance is not positive."""
    return F.when(
        radiance > 0,
        F.try_divide(calibration.k2, F.log(calibration.k1 / radiance + 1))
        - _ZERO_CELSIUS_IN_KELVIN,
    )


def round_half_away_from_zero(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero, avoiding the decimal arithmetic of Spark's ``round``."""
    return (value + F.signum(value) * 0.5).try_cast("int")


def stored(value: Column) -> Column:
    """Convert reflectance to its storage format, an integer scaled by 10,000. Values are never clipped."""
    return round_half_away_from_zero(value * REFLECTANCE_SCALE)


def evi(blue: Column, red: Column, nir: Column) -> Column:
    """Compute EVI from scaled reflectances as a 32-bit float, or null if the denominator is zero."""
    blue, red, nir = (band.cast("double") for band in (blue, red, nir))
    # Gain, aerosol coefficients and canopy background adjustment from Huete et al. (2002).
    return F.try_divide(
        2.5 * (nir - red), nir + 6 * red - 7.5 * blue + REFLECTANCE_SCALE
    ).cast("float")


def is_valid_evi(value: Column) -> Column:
    """Check whether a value is in (0, 1]. NaN is rejected because Spark orders it above every number."""
    return (value > 0) & (value <= 1)


def is_obscured(pixel_class: Column) -> Column:
    """Check whether a pixel is cloud or shadow. Snow and water do not count as obscured."""
    return pixel_class.isin(CLOUD, SHADOW)


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values caused by floating-point cancellation with zero."""
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
