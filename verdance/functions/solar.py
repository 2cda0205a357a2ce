"""Solar position from the Astronomical Almanac's low-precision formulas, accurate to about 0.01 degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_UNIX_DAY_OF_J2000 = 10_957.5


def subsolar_point(date: Column, utc_seconds: Column) -> tuple[Column, Column]:
    """Return the longitude and latitude, in degrees, at which the sun is directly overhead."""
    j2000_days = F.unix_date(date) + utc_seconds / _SECONDS_PER_DAY - _UNIX_DAY_OF_J2000
    mean_anomaly = F.radians(357.528 + 0.9856003 * j2000_days)
    ecliptic_lon = F.radians(
        280.460
        + 0.9856474 * j2000_days
        + 1.915 * F.sin(mean_anomaly)
        + 0.020 * F.sin(2 * mean_anomaly)
    )
    obliquity = F.radians(23.439 - 0.0000004 * j2000_days)
    right_ascension = F.degrees(
        F.atan2(F.cos(obliquity) * F.sin(ecliptic_lon), F.cos(ecliptic_lon))
    )
    sidereal_time = 280.46061837 + 360.98564736629 * j2000_days
    return F.pmod(right_ascension - sidereal_time, F.lit(360.0)), F.degrees(
        F.asin(F.sin(obliquity) * F.sin(ecliptic_lon))
    )


def sun_direction(
    lon: Column, lat: Column, sun_lon: Column, sun_lat: Column
) -> tuple[Column, Column]:
    """Return the solar zenith and azimuth (clockwise from true north) in degrees, ignoring refraction."""
    delta_lon = F.radians(sun_lon - lon)
    lat_rad = F.radians(lat)
    declination = F.radians(sun_lat)
    east = F.cos(declination) * F.sin(delta_lon)
    north = F.cos(lat_rad) * F.sin(declination) - F.sin(lat_rad) * F.cos(
        declination
    ) * F.cos(delta_lon)
    up = F.sin(lat_rad) * F.sin(declination) + F.cos(lat_rad) * F.cos(
        declination
    ) * F.cos(delta_lon)
    zenith = F.atan2(F.sqrt(east * east + north * north), up)
    return F.degrees(zenith), F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0))
