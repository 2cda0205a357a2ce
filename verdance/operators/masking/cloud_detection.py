"""Detect clouds using spectral tests and per-scene thresholds.

This is the first stage of the Fmask algorithm: Zhu and Woodcock (2012), with the cirrus band and Sentinel-2 as in
Zhu, Wang and Woodcock (2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import radiometry
from verdance.operators.imagery.angles import (
    sin_sun_elevation,
    with_sun_elevation_coefficients,
)
from verdance.operators.imagery.bands import (
    layers_for_roles,
    explode_pixel_positions,
    stack_tiles,
    with_pixel_values,
)
from verdance.operators.imagery.calibration import (
    VISIBLE,
    Calibration,
    gain_columns,
    is_saturated,
)
from verdance.scaling.lookup import LookupTable
from verdance.scaling.percentiles import exact_percentile
from verdance.scaling.staging import cached, with_columns_no_pushdown
from verdance.sensors import SENSORS, SENTINEL, Sensor, by_sensor
from verdance.sources.landsat_metadata import read_mtl

REFLECTIVE = (*VISIBLE, "nir", "swir1", "swir2")


@dataclass(frozen=True)
class CloudSettings:
    """The published Fmask thresholds. Reflectances are fractions and temperatures are degrees Celsius."""

    cloud_min_swir2: float = 0.03
    cloud_max_celsius: float = 27.0
    cloud_max_ndsi: float = 0.8
    cloud_max_ndvi: float = 0.8
    cloud_max_whiteness: float = 0.7
    cloud_min_haze: float = 0.08
    cloud_min_nir_to_swir1: float = 0.75
    water_max_ndvi_and_nir: tuple[tuple[float, float], ...] = (
        (0.01, 0.11),
        (0.1, 0.05),
    )
    water_max_swir1: float = 0.11
    snow_min_ndsi: float = 0.15
    snow_max_celsius: float = 3.8
    snow_min_nir: float = 0.11
    snow_min_green: float = 0.1
    low_percentile: float = 0.175
    high_percentile: float = 0.825
    celsius_margin: float = 4.0
    full_cirrus: float = 0.04
    water_probability: float = 0.5
    land_probability_margin: float = 0.2
    certain_probability: float = 0.99
    certain_chill: float = 35.0


def spectral_calibration(
    scene_files: DataFrame | None, sensors: Sequence[Sensor], local_sun: bool
) -> Calibration:
    """Build the calibration for :func:`spectral_stack`, so that a job can prepare it concurrently with other work."""
    return Calibration(
        scene_files,
        layers_for_roles(*REFLECTIVE, "cirrus", "thermal", sensors=sensors),
        local_sun,
    )


def spectral_stack(
    band_tiles: DataFrame,
    scene_files: DataFrame | None,
    sensors: Sequence[Sensor] = SENSORS,
    *extra_roles: str,
    local_sun: bool = False,
    calibration: Calibration | None = None,
) -> DataFrame:
    """Build the calibrated stack of the bands required for cloud detection.

    If ``local_sun`` is true, each Landsat pixel is corrected with its own sun elevation at acquisition time instead
    of the scene-centre elevation from the metadata.
    """
    layers = layers_for_roles(
        *REFLECTIVE, "cirrus", "thermal", *extra_roles, sensors=sensors
    )
    calibration = calibration or spectral_calibration(scene_files, sensors, local_sun)
    stack = calibration.attach(stack_tiles(band_tiles, layers))
    if local_sun:
        stack = with_sun_elevation_coefficients(stack, read_mtl(scene_files))
    return stack.withColumn(
        "has_thermal", by_sensor(lambda sensor: "thermal" in sensor.roles)
    )


def complete_pixels(pixel_positions: DataFrame) -> DataFrame:
    """Compute reflectances and ``celsius`` for the pixel at each row's ``spot``, keeping only complete pixels.

    A pixel is complete if it has all six reflectances and, for sensors with a thermal band, a temperature.
    """
    raw_pixels = with_pixel_values(pixel_positions, (*REFLECTIVE, "cirrus", "thermal"))
    reflectances = {
        name: radiometry.reflectance(F.col(name), gain_columns(name))
        for name in (*REFLECTIVE, "cirrus")
    }
    if "sun_here" in pixel_positions.columns:
        illumination = F.when(F.col("sensor") == SENTINEL.name, 1.0).otherwise(
            sin_sun_elevation(F.col("spot"))
        )
        raw_pixels = with_columns_no_pushdown(raw_pixels, light=illumination).filter(
            F.col("light") > 0
        )
        reflectances = {
            name: value / F.col("light") for name, value in reflectances.items()
        }
    calibrated = with_columns_no_pushdown(
        raw_pixels,
        **reflectances,
        celsius=radiometry.brightness_temperature_celsius(
            radiometry.apply_gain_offset(F.col("thermal"), gain_columns("thermal")),
            gain_columns("thermal"),
        ),
        green_saturated=is_saturated("green"),
        red_saturated=is_saturated("red"),
    )
    return calibrated.dropna(subset=list(REFLECTIVE)).filter(
        F.isnotnull("celsius") | ~F.col("has_thermal")
    )


def spectral_pixels(
    stack: DataFrame, settings: CloudSettings = CloudSettings()
) -> DataFrame:
    """Return each complete pixel with its reflectances, ``celsius``, spectral indices and spectral test results."""
    blue, green, red, nir, swir1, swir2 = map(F.col, REFLECTIVE)
    celsius = F.col("celsius")
    has_thermal = F.col("has_thermal")
    pixels = complete_pixels(explode_pixel_positions(stack))
    mean_visible = (blue + green + red) / 3
    with_indices = pixels.withColumns(
        {
            "ndvi": F.try_divide(nir - red, nir + red),
            "ndsi": F.try_divide(green - swir1, green + swir1),
            "whiteness": F.try_divide(
                F.abs(blue - mean_visible)
                + F.abs(green - mean_visible)
                + F.abs(red - mean_visible),
                mean_visible,
            ),
        }
    )
    ndvi, ndsi = F.col("ndvi"), F.col("ndsi")
    is_candidate = (
        (swir2 > settings.cloud_min_swir2)
        & (~has_thermal | (celsius < settings.cloud_max_celsius))
        & (ndsi < settings.cloud_max_ndsi)
        & (ndvi < settings.cloud_max_ndvi)
        & (F.col("whiteness") < settings.cloud_max_whiteness)
        & (blue - 0.5 * red > settings.cloud_min_haze)
        & (F.try_divide(nir, swir1) > settings.cloud_min_nir_to_swir1)
    )
    is_water = F.lit(False)
    for max_ndvi, max_nir in settings.water_max_ndvi_and_nir:
        is_water |= (ndvi < max_ndvi) & (nir < max_nir)
    is_snow = (
        (ndsi > settings.snow_min_ndsi)
        & (~has_thermal | (celsius < settings.snow_max_celsius))
        & (nir > settings.snow_min_nir)
        & (green > settings.snow_min_green)
    )
    return with_columns_no_pushdown(
        with_indices,
        is_candidate=_null_as_false(is_candidate),
        is_water=_null_as_false(is_water),
        is_snow=_null_as_false(is_snow),
    )


def scaled_infrared_mean() -> Column:
    """Return the scaled mean of NIR and SWIR1 reflectance. Shadow is dark in both bands, but bare soil in only one."""
    return radiometry.stored((F.col("nir") + F.col("swir1")) / 2)


def is_open_water(settings: CloudSettings) -> Column:
    """Return whether a pixel is open water. Shaded bare soil also passes the water test, but reflects in SWIR2 (2.2 um)."""
    return F.col("is_water") & (F.col("swir2") < settings.cloud_min_swir2)


class CloudDetection:
    """Compute per-scene thresholds for a spectral stack and use them to detect clouds.

    The stack is read three times and should be materialized. No step gathers a scene's pixels into one partition.
    ``with_rim`` also computes the clear-land infrared level needed for shadow detection, without an extra pass.
    """

    def __init__(
        self,
        stack: DataFrame,
        settings: CloudSettings = CloudSettings(),
        with_rim: bool = False,
    ):
        self._settings = settings
        self._stack = stack
        clear_sky_stats = LookupTable(self._clear_sky_levels(with_rim), ["product_id"])
        clear_land = self._with_probability(clear_sky_stats).filter(_is_clear_land())
        with cached(clear_land.select("product_id", "probability")) as probabilities:
            percentiles = exact_percentile(
                probabilities,
                ["product_id"],
                "probability",
                settings.high_percentile,
                (-1.0, 3.0),
            )
            land_thresholds = percentiles.select(
                "product_id",
                (F.col("percentile") + settings.land_probability_margin).alias(
                    "land_threshold"
                ),
            )
            unioned = clear_sky_stats.table.unionByName(
                land_thresholds, allowMissingColumns=True
            )
            merged = unioned.groupBy("product_id").agg(
                *(F.max(name).alias(name) for name in unioned.columns[1:])
            )
            self._thresholds = LookupTable(merged, ["product_id"])

    @property
    def thresholds(self) -> DataFrame:
        """Per-product ``cold_land``, ``warm_land`` and ``warm_water`` in degrees Celsius, ``land_threshold``, and
        optionally ``rim``, the low percentile of :func:`scaled_infrared_mean` over clear land.
        """
        return self._thresholds.table

    def pixels(self) -> DataFrame:
        """Return the spectral pixels with their cloud ``probability`` and ``is_cloud`` flag.

        A scene without clear land has no baseline to compare against, so every candidate is classified as cloud.
        """
        settings = self._settings
        probability = F.col("probability")
        is_candidate = F.col("is_candidate")
        is_certain = probability > settings.certain_probability
        is_land_cloud = (
            is_candidate & (probability > F.col("land_threshold"))
        ) | is_certain
        is_water_cloud = F.when(
            F.col("is_water"), is_candidate & (probability > settings.water_probability)
        )
        is_cold = F.col("celsius") < F.col("cold_land") - settings.certain_chill
        has_clear_land = F.coalesce("cold_land", "land_threshold").isNotNull()
        is_cloud = F.when(
            has_clear_land,
            _null_as_false(is_water_cloud.otherwise(is_land_cloud) | is_cold),
        ).otherwise(is_candidate)
        return self._with_probability(self._thresholds).withColumn("is_cloud", is_cloud)

    def _clear_sky_levels(self, with_rim: bool) -> DataFrame:
        """Compute per-scene percentiles over clear land and open water.

        A band has at most 65,536 distinct values, so pre-aggregating into a histogram leaves a small table per scene.
        """
        low = self._settings.low_percentile
        high = self._settings.high_percentile
        celsius = F.col("celsius")
        percentile_specs = [
            (F.when(_is_clear_land(), celsius), {"cold_land": low, "warm_land": high}),
            (F.when(is_open_water(self._settings), celsius), {"warm_water": high}),
        ]
        if with_rim:
            percentile_specs.append(
                (F.when(_is_clear_land(), scaled_infrared_mean()), {"rim": low})
            )
        histogram = (
            spectral_pixels(
                self._stack if with_rim else self._stack.filter("has_thermal"),
                self._settings,
            )
            .select(
                "product_id",
                F.posexplode(F.array(*(value for value, _ in percentile_specs))).alias(
                    "kind", "value"
                ),
            )
            .filter(F.col("value").isNotNull())
            .groupBy("product_id", "kind", "value")
            .agg(F.count("*").alias("n"))
        )
        percentile_aggs = (
            F.percentile(
                F.when(F.col("kind") == kind, F.col("value")), fraction, F.col("n")
            ).alias(name)
            for kind, (_, fractions) in enumerate(percentile_specs)
            for name, fraction in fractions.items()
        )
        return histogram.groupBy("product_id").agg(*percentile_aggs)

    def _with_probability(self, thresholds: LookupTable) -> DataFrame:
        settings = self._settings
        celsius = F.col("celsius")
        margin = self._settings.celsius_margin
        ndvi = F.when(F.col("red_saturated"), 0.0).otherwise(F.abs("ndvi"))
        ndsi = F.when(F.col("green_saturated"), 0.0).otherwise(F.abs("ndsi"))
        whiteness = F.col("whiteness")
        variability_prob = F.when(
            (ndvi + ndsi + whiteness).isNotNull(), 1 - F.greatest(ndvi, ndsi, whiteness)
        )
        brightness = F.least("swir1", F.lit(settings.water_max_swir1))

        def temperature_prob(value: Column) -> Column:
            return F.when(F.col("has_thermal"), value).otherwise(1.0)

        low_temp = F.col("cold_land")
        high_temp = F.col("warm_land")
        land_prob = (
            temperature_prob(
                (high_temp + margin - celsius) / (high_temp - low_temp + 2 * margin)
            )
            * variability_prob
        )
        water_prob = (
            temperature_prob((F.col("warm_water") - celsius) / margin)
            * brightness
            / settings.water_max_swir1
        )
        cirrus_prob = F.coalesce(F.col("cirrus") / settings.full_cirrus, F.lit(0.0))
        pixels = spectral_pixels(thresholds.join(self._stack, "left"), settings)
        return with_columns_no_pushdown(
            pixels,
            probability=F.when(F.col("is_water"), water_prob).otherwise(land_prob)
            + cirrus_prob,
        )


def _is_clear_land() -> Column:
    return ~F.col("is_candidate") & ~F.col("is_water")


def _null_as_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))
