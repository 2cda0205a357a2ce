"""Convert between WGS84 longitude/latitude and UTM using the Krueger series as given by Karney (2011).

The error is below a millimetre. Each row's ``epsg`` determines the zone and hemisphere. Intermediate values are
stored in temporary columns so that each is computed once per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEMI_MAJOR_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_SCALE = 0.9996
FALSE_EASTING_M = 500_000.0
_SOUTHERN_FALSE_NORTHING_M = 10_000_000.0

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_RADIUS_M = _SCALE * _SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_FORWARD_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
)
_INVERSE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
)
_LATITUDE_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def with_utm(df: DataFrame, lon: Column, lat: Column) -> DataFrame:
    """Add ``easting`` and ``northing`` columns for a position given in degrees."""
    sin_lat = F.col("_sine")
    exp_isometric_lat = F.col("_growth")
    ellipsoid_factor = F.pow(
        (1 - _ECCENTRICITY * sin_lat) / (1 + _ECCENTRICITY * sin_lat), _ECCENTRICITY / 2
    )
    spherical_coords = {
        "_xi": F.atan2(_sinh(exp_isometric_lat), F.cos("_lon")),
        "_eta": F.atanh(F.sin("_lon") / _cosh(exp_isometric_lat)),
    }
    projected = (
        df.withColumns(
            {
                "_lon": F.radians(lon - central_meridian()),
                "_sine": F.sin(F.radians(lat)),
            }
        )
        .withColumn(
            "_growth", F.sqrt(F.try_divide(1 + sin_lat, 1 - sin_lat)) * ellipsoid_factor
        )
        .withColumns(spherical_coords)
    )
    utm_coords = {
        "easting": FALSE_EASTING_M + _RADIUS_M * F.col("_eta"),
        "northing": _false_northing() + _RADIUS_M * F.col("_xi"),
    }
    return (
        _add_series(projected, _FORWARD_COEFFICIENTS)
        .withColumns(utm_coords)
        .drop("_lon", "_sine", "_growth", "_xi", "_eta")
    )


def with_lon_lat(df: DataFrame, easting: Column, northing: Column) -> DataFrame:
    """Add ``lon`` and ``lat`` columns for a position given in metres. Near the antimeridian ``lon`` may exceed 180."""
    xi = F.col("_xi")
    exp_eta = F.col("_growth")
    conformal_lat = F.col("_conformal")
    lat = sum(
        (
            c * F.sin(2 * order * conformal_lat)
            for order, c in enumerate(_LATITUDE_COEFFICIENTS, 1)
        ),
        conformal_lat,
    )
    planar_coords = {
        "_xi": (northing - _false_northing()) / _RADIUS_M,
        "_eta": (easting - FALSE_EASTING_M) / _RADIUS_M,
    }
    return (
        _add_series(
            df.withColumns(planar_coords),
            [-coefficient for coefficient in _INVERSE_COEFFICIENTS],
        )
        .withColumn("_growth", F.exp("_eta"))
        .withColumn("_conformal", F.asin(F.sin(xi) / _cosh(exp_eta)))
        .withColumns(
            {
                "lon": central_meridian()
                + F.degrees(F.atan2(_sinh(exp_eta), F.cos(xi))),
                "lat": F.degrees(lat),
            }
        )
        .drop("_xi", "_eta", "_growth", "_conformal")
    )


def with_pixel_lon_lat(df: DataFrame, y: Column, x: Column) -> DataFrame:
    """Add ``lon`` and ``lat`` columns for a position given in pixels from the origin of the row's working grid."""
    pixel_size = F.col("pixel_m")
    return with_lon_lat(
        df, F.col("origin_x") + x * pixel_size, F.col("origin_y") - y * pixel_size
    )


def central_meridian() -> Column:
    """Return the longitude of the central meridian of the row's UTM zone."""
    return (F.col("epsg") % 100) * 6.0 - 183


def _false_northing() -> Column:
    return F.when(F.col("epsg") >= 32700, _SOUTHERN_FALSE_NORTHING_M).otherwise(0.0)


def _add_series(df: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Add c1*sin(2z) + c2*sin(4z) + c3*sin(6z) to z = xi + i*eta, as sin(2z) times a polynomial in cos(2z)."""
    c1, c2, c3 = coefficients
    sin_2xi = F.col("_sin")
    cos_2xi = F.col("_cos")
    exp_2eta = F.col("_exp")
    real = cos_2xi * _cosh(exp_2eta)
    imaginary = -sin_2xi * _sinh(exp_2eta)
    factor_real = (
        c1 - c3 + 2 * c2 * real + 4 * c3 * (real * real - imaginary * imaginary)
    )
    factor_imaginary = (2 * c2 + 8 * c3 * real) * imaginary
    terms = {
        "_a": sin_2xi * _cosh(exp_2eta),
        "_b": cos_2xi * _sinh(exp_2eta),
        "_c": factor_real,
        "_d": factor_imaginary,
    }
    a, b, c, d = map(F.col, terms)
    xi, eta = F.col("_xi"), F.col("_eta")
    double_angle_terms = {
        "_sin": F.sin(2 * xi),
        "_cos": F.cos(2 * xi),
        "_exp": F.exp(2 * eta),
    }
    updated_coords = {"_xi": xi + a * c - b * d, "_eta": eta + a * d + b * c}
    return (
        df.withColumns(double_angle_terms)
        .withColumns(terms)
        .withColumns(updated_coords)
        .drop(*double_angle_terms, *terms)
    )


def _sinh(exp_x: Column) -> Column:
    return (exp_x - 1 / exp_x) * 0.5


def _cosh(exp_x: Column) -> Column:
    return (exp_x + 1 / exp_x) * 0.5
