"""Reference UTM projection from its definition (no series expansion) and solar position from Meeus's formulas."""

from __future__ import annotations

from datetime import datetime

import numpy as np

_A, _E = 6_378_137.0, 0.08181919084262149


def to_utm(lon, lat, epsg):
    """Project to UTM by analytic continuation of the meridian arc length to complex isometric latitudes."""

    def isometric_latitude(phi):
        return np.arctanh(np.sin(phi)) - _E * np.arctanh(_E * np.sin(phi))

    target = isometric_latitude(np.radians(lat)) + 1j * np.radians(
        (lon - (epsg % 100 * 6 - 183) + 180) % 360 - 180
    )
    phi = np.arcsin(np.tanh(target))
    for _ in range(5):
        phi = phi - (isometric_latitude(phi) - target) * (
            1 - (_E * np.sin(phi)) ** 2
        ) * np.cos(phi) / (1 - _E**2)
    nodes, weights = np.polynomial.legendre.leggauss(12)
    arc = sum(
        w / 2 * phi * (1 - (_E * np.sin(phi * (n + 1) / 2)) ** 2) ** -1.5
        for n, w in zip(nodes, weights)
    )
    arc = 0.9996 * _A * (1 - _E**2) * arc
    return 500_000 + arc.imag, arc.real + np.where(np.asarray(epsg) > 32700, 1e7, 0)


def from_utm(easting, northing, epsg):
    """Convert UTM coordinates to longitude and latitude by iteratively inverting ``to_utm``."""
    lon = epsg % 100 * 6.0 - 183 + 0 * easting
    lat = (northing - np.where(np.asarray(epsg) > 32700, 1e7, 0)) / 111_000
    for _ in range(14):
        east, north = to_utm(lon, lat, epsg)
        lon = lon + (easting - east) / (111_400 * np.cos(np.radians(lat)))
        lat = lat + (northing - north) / 111_100
    return (lon + 180) % 360 - 180, lat


def sun_direction_enu(lon, lat, time: datetime):
    """Return the east, north and up components of the unit vector pointing to the sun."""
    centuries = (time - datetime(2000, 1, 1, 12)).total_seconds() / 86_400 / 36_525
    mean_longitude, mean_anomaly = np.radians(
        [280.46646 + 36000.76983 * centuries, 357.52911 + 35999.05029 * centuries]
    )
    eccentricity = 0.016708634 - 0.000042037 * centuries
    obliquity = np.radians(23.439291 - 0.0130042 * centuries)
    apparent_longitude = mean_longitude + np.radians(
        1.914602 * np.sin(mean_anomaly) + 0.019993 * np.sin(2 * mean_anomaly) - 0.00569
    )
    declination = np.arcsin(np.sin(obliquity) * np.sin(apparent_longitude))
    y = np.tan(obliquity / 2) ** 2
    equation_of_time = (
        y * np.sin(2 * mean_longitude)
        - 2
        * eccentricity
        * np.sin(mean_anomaly)
        * (1 - 2 * y * np.cos(2 * mean_longitude))
        - y * y / 2 * np.sin(4 * mean_longitude)
        - 1.25 * eccentricity**2 * np.sin(2 * mean_anomaly)
    )
    hours = time.hour + time.minute / 60 + time.second / 3600
    hour_angle = np.radians(15 * (hours - 12) + lon) + equation_of_time
    phi = np.radians(lat)
    equatorial_x = np.cos(declination) * np.cos(hour_angle)
    return np.array(
        [
            -np.cos(declination) * np.sin(hour_angle),
            np.sin(declination) * np.cos(phi) - equatorial_x * np.sin(phi),
            np.sin(declination) * np.sin(phi) + equatorial_x * np.cos(phi),
        ]
    )
