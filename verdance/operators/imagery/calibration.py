"""Radiometric calibration: join each product's gains to its tiles and derive reflectance, temperature and saturation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import radiometry
from verdance.functions.radiometry import BandCalibration
from verdance.functions.text import map_lookup
from verdance.operators.imagery.angles import (
    landsat_scene_sun_angles,
    with_sun_angles,
    join_subsolar_point,
)
from verdance.operators.imagery.bands import (
    LANDSAT_REFLECTIVE,
    LANDSAT_THERMAL,
    Layers,
    layers_for_roles,
    explode_stack_pixels,
    explode_pixel_positions,
    stack_tiles,
    with_pixel_values,
)
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import L7, LANDSAT, SENTINEL, by_sensor
from verdance.sources.landsat_metadata import mtl_band_number, mtl_number, read_mtl

# Landsat-7 solar irradiances in W/(m^2 um) and thermal constants, from Chander, Markham and Helder (2009).
L7_SOLAR_IRRADIANCE = {
    "B1": 1997.0,
    "B2": 1812.0,
    "B3": 1533.0,
    "B4": 1039.0,
    "B5": 230.8,
    "B7": 84.9,
}
L7_K1, L7_K2 = 666.09, 1282.71

VISIBLE = ("blue", "green", "red")


def gain_columns(layer: str) -> BandCalibration:
    """Return the columns that :class:`Calibration` attaches for a layer."""
    return BandCalibration(
        *(F.col(f"{layer}_{name}") for name in BandCalibration._fields)
    )


class Calibration:
    """Per-product calibration gains for the layers of a stack.

    Sentinel-2 digital numbers (DNs) are already scaled reflectance, so layers without a Landsat band need no
    ``scene_files``. With ``overhead_sun`` the gains omit the sun elevation correction, so it can be applied per pixel.
    """

    def __init__(
        self, scene_files: DataFrame | None, layers: Layers, overhead_sun: bool = False
    ):
        self._bands = {
            name: sensor_bands
            for name, sensor_bands in layers.items()
            if name != "mask"
        }
        has_landsat = any(
            sensor.name in sensor_bands
            for sensor in LANDSAT
            for sensor_bands in self._bands.values()
        )
        self._products = None
        if has_landsat:
            self._products = LookupTable(
                product_gains(scene_files, self._bands, overhead_sun), ["product_id"]
            )

    def attach(self, stack: DataFrame) -> DataFrame:
        """Add each layer's gains to the tiles, as the columns returned by :func:`gain_columns`."""
        is_scaled = F.col("sensor") == SENTINEL.name
        defaults = dict(
            gain=F.when(is_scaled, 1.0),
            offset=F.when(is_scaled, 0.0),
            divisor=F.when(is_scaled, radiometry.REFLECTANCE_SCALE),
            max_count=by_sensor(lambda sensor: sensor.max_count),
        )
        gains = F.array_repeat(_gains_struct(**defaults), len(self._bands))
        if self._products is not None:
            stack = self._products.join(stack, "left")
            gains = F.coalesce("gains", gains)
        columns = (
            f"gains[{n}].{name} AS {layer}_{name}"
            for n, layer in enumerate(self._bands)
            for name in BandCalibration._fields
        )
        return stack.withColumn("gains", gains).selectExpr("*", *columns).drop("gains")

    def failures(self, band_tiles: DataFrame) -> DataFrame:
        """Return the Landsat products for which no layer's reflectance can be computed, with the ``reason``."""
        products = (
            band_tiles.filter(F.col("sensor") != SENTINEL.name)
            .select("product_id")
            .distinct()
        )
        has_gains = F.exists("gains", lambda g: (g["gain"] + g["offset"]).isNotNull())
        is_usable = F.exists(
            "gains", lambda g: (g["gain"] + g["offset"] + g["divisor"]).isNotNull()
        )
        reason = (
            F.when(F.col("gains").isNull(), "no_metadata")
            .when(~has_gains, "no_gains")
            .when(~is_usable, "no_sun")
        )
        return (
            self._products.join(products, "left")
            .select("product_id", reason.alias("reason"))
            .dropna()
        )


def calibrated_stack(
    band_tiles: DataFrame, scene_files: DataFrame | None, layers: Layers
) -> DataFrame:
    """Stack the layers and attach their gains."""
    return Calibration(scene_files, layers).attach(stack_tiles(band_tiles, layers))


def product_gains(
    scene_files: DataFrame, layers: Layers, overhead_sun: bool = False
) -> DataFrame:
    """Build a ``gains`` array, with one struct per layer, for each Landsat product that has an MTL.

    A legacy Landsat-7 band has only radiance gains, so its divisor also includes the solar irradiance at the Earth.
    """
    is_l7 = F.col("sensor") == L7.name
    sin_elevation = F.col("sun_height")

    def band_gains(band: Column) -> Column:
        is_thermal = by_sensor(lambda sensor: band.isin(*sensor.thermal_bands))
        is_legacy = is_l7 & mtl_band_number("REFLECTANCE_MULT", band).isNull()

        def rescaling_factor(suffix: str) -> Column:
            radiance_factor = F.when(
                is_thermal | is_legacy, mtl_band_number(f"RADIANCE_{suffix}", band)
            )
            return radiance_factor.otherwise(
                mtl_band_number(f"REFLECTANCE_{suffix}", band)
            )

        irradiance_factor = F.try_divide(
            map_lookup(band, L7_SOLAR_IRRADIANCE), math.pi * F.col("sun_distance") ** 2
        )
        return _gains_struct(
            gain=rescaling_factor("MULT"),
            offset=rescaling_factor("ADD"),
            divisor=F.when(is_legacy, irradiance_factor * sin_elevation).otherwise(
                sin_elevation
            ),
            k1=F.coalesce(mtl_band_number("K1_CONSTANT", band), F.when(is_l7, L7_K1)),
            k2=F.coalesce(mtl_band_number("K2_CONSTANT", band), F.when(is_l7, L7_K2)),
            max_count=F.coalesce(
                mtl_band_number("QUANTIZE_CAL_MAX", band),
                by_sensor(lambda sensor: sensor.max_count),
            ),
        )

    elevation = F.lit(90.0) if overhead_sun else mtl_number("SUN_ELEVATION")
    scenes = with_columns_no_pushdown(
        read_mtl(scene_files),
        sun_height=F.when(elevation > 0, F.sin(F.radians(elevation))),
        sun_distance=mtl_number("EARTH_SUN_DISTANCE"),
    )
    bands = by_sensor(
        lambda s: F.lit(
            [sensor_bands.get(s.name) for sensor_bands in layers.values()]
        ).cast("array<string>")
    )
    return scenes.select("product_id", F.transform(bands, band_gains).alias("gains"))


def scaled_reflectance_layer(layer: str) -> Column:
    """Convert a calibrated stack's layer from DNs to scaled reflectance, masking fill values to null."""

    def to_reflectance(dn: Column) -> Column:
        return radiometry.reflectance(
            radiometry.mask_fill_value(dn, F.col("fill_count")), gain_columns(layer)
        )

    return F.transform(F.transform(layer, to_reflectance), radiometry.stored)


def toa_reflectance(band_tiles: DataFrame, calibration: Calibration) -> DataFrame:
    """Compute scaled top-of-atmosphere reflectance for each reflective Landsat band, dropping all-null pixels.

    ``calibration`` must be built for the :data:`LANDSAT_REFLECTIVE` layers.
    """
    layers = LANDSAT_REFLECTIVE
    return _select_scaled_reflectances(
        explode_stack_pixels(
            calibration.attach(stack_tiles(band_tiles, layers)), layers
        )
    )


def toa_reflectance_by_local_sun(
    band_tiles: DataFrame, scene_files: DataFrame
) -> DataFrame:
    """Like :func:`toa_reflectance`, but using the per-pixel sun angle instead of the scene-centre angle.

    Across a whole scene the two differ by about a degree, which changes reflectance by a few percent in winter.
    """
    metadata = read_mtl(scene_files)
    stack = join_subsolar_point(
        calibrated_stack(band_tiles, scene_files, LANDSAT_REFLECTIVE), metadata
    )
    centres = landsat_scene_sun_angles(metadata).select(
        "product_id", F.cos(F.radians("sun_zenith")).alias("centre_light")
    )
    pixels = with_sun_angles(
        explode_pixel_positions(lookup_join(stack, centres, ["product_id"]))
    ).filter(F.col("sun_zenith") < 90)
    corrected = with_columns_no_pushdown(
        pixels, correction=F.col("centre_light") / F.cos(F.radians("sun_zenith"))
    )
    return _select_scaled_reflectances(
        with_pixel_values(corrected, LANDSAT_REFLECTIVE), F.col("correction")
    )


def brightness_temperature(band_tiles: DataFrame, scene_files: DataFrame) -> DataFrame:
    """Compute ``radiance`` and ``celsius`` for both Landsat thermal bands at each pixel with a non-null DN."""

    def thermal_reading(layer: str) -> Column:
        radiance = radiometry.apply_gain_offset(F.col(layer), gain_columns(layer))
        return F.struct(
            F.col(layer).alias("raw"),
            map_lookup(F.col("sensor"), LANDSAT_THERMAL[layer]).alias("band"),
            radiance.alias("radiance"),
            radiometry.brightness_temperature_celsius(
                radiance, gain_columns(layer)
            ).alias("celsius"),
        )

    pixels = explode_stack_pixels(
        calibrated_stack(band_tiles, scene_files, LANDSAT_THERMAL), LANDSAT_THERMAL
    )
    readings = pixels.select(
        "product_id",
        "y",
        "x",
        F.inline(F.array(*map(thermal_reading, LANDSAT_THERMAL))),
    )
    return readings.filter(F.col("raw").isNotNull()).select(
        "product_id", "band", "y", "x", "radiance", "celsius"
    )


def is_saturated(layer: str) -> Column:
    """Check whether a pixel's DN has reached the band's maximum; false if the DN is null."""
    return F.coalesce(F.col(layer) >= gain_columns(layer).max_count, F.lit(False))


def saturated_pixels(band_tiles: DataFrame, scene_files: DataFrame) -> DataFrame:
    """Return the Landsat pixels saturated in blue, green or red, with a flag for each band."""
    stack = calibrated_stack(
        band_tiles, scene_files, layers_for_roles(*VISIBLE, sensors=LANDSAT)
    )
    has_saturation = F.greatest(
        *(F.array_max(name) >= gain_columns(name).max_count for name in VISIBLE)
    )
    flags = {f"{name}_saturated": is_saturated(name) for name in VISIBLE}
    pixels = explode_stack_pixels(stack.filter(has_saturation), VISIBLE).withColumns(
        flags
    )
    return pixels.select("product_id", "y", "x", *flags).filter(F.greatest(*flags))


def _select_scaled_reflectances(
    pixels: DataFrame, correction: Column | float = 1.0
) -> DataFrame:
    names = list(LANDSAT_REFLECTIVE)
    values = {
        name: radiometry.reflectance(F.col(name), gain_columns(name)) * correction
        for name in names
    }
    scaled_columns = (radiometry.stored(F.col(name)).alias(name) for name in names)
    valid_pixels = with_columns_no_pushdown(pixels, **values).filter(
        F.coalesce(*names).isNotNull()
    )
    return valid_pixels.select("product_id", "y", "x", *scaled_columns)


def _gains_struct(**values: Column) -> Column:
    return F.struct(
        *(
            F.lit(values.get(name)).cast("double").alias(name)
            for name in BandCalibration._fields
        )
    )
