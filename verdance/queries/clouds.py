"""Cloud and shadow detection queries, and the processing jobs that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.radiometry import snap_to_zero
from verdance.operators.imagery.angles import landsat_scene_sun_angles
from verdance.operators.imagery.bands import TILE_KEY, layers_for_roles, stack_tiles
from verdance.operators.imagery.calibration import (
    calibrated_stack,
    scaled_reflectance_layer,
)
from verdance.operators.masking import class_mask, cloud_shapes, shadows
from verdance.operators.masking.cloud_detection import (
    CloudDetection,
    spectral_pixels,
    spectral_stack,
)
from verdance.plans import processing
from verdance.queries.scenes import RUN_DAY
from verdance.scaling.staging import materialize
from verdance.sensors import LANDSAT, SENSORS, SENTINEL, Sensor
from verdance.sources.landsat_metadata import read_mtl
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input, read_inputs, write_table

_PIXEL_KEY = ("product_id", "y", "x")


def spectral_cloud_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spectral indices and cloud candidate, water and snow flags for pixels with all required bands."""
    index_cols = (
        snap_to_zero(F.col(name)).alias(name) for name in ("ndvi", "ndsi", "whiteness")
    )
    pixels = spectral_pixels(spectral_stack(*_read_scene_inputs(spark, data_dir)))
    return pixels.select(
        *_PIXEL_KEY, *index_cols, "is_candidate", "is_water", "is_snow"
    )


def detect_clouds_landsat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud probability and flag for each complete Landsat pixel, and write per-scene thresholds."""
    detection = CloudDetection(
        materialize(spectral_stack(*_read_scene_inputs(spark, data_dir), LANDSAT))
    )
    write_table(detection.thresholds, fresh_folder(spark, "cloud-thresholds"))
    return detection.pixels().select(
        *_PIXEL_KEY, snap_to_zero(F.col("probability")).alias("probability"), "is_cloud"
    )


def detect_clouds_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cloud probability, cloud flag and scene threshold for each complete Sentinel-2 pixel."""
    stack = materialize(
        spectral_stack(read_input(spark, data_dir, "band_tiles"), None, [SENTINEL])
    )
    numeric_cols = (
        snap_to_zero(F.col(name)).alias(name)
        for name in ("probability", "land_threshold")
    )
    return CloudDetection(stack).pixels().select(*_PIXEL_KEY, *numeric_cols, "is_cloud")


def smooth_and_buffer_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Despeckle the supplied masks and return the pixels within 150 m of a cloud."""
    return cloud_shapes.smooth_and_buffer(_read_masks(spark, data_dir))


def cloud_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, bounding box and centroid of each connected cloud in the supplied masks."""
    fragments = cloud_shapes.cloud_fragments(materialize(_read_masks(spark, data_dir)))
    return cloud_shapes.measure_clouds(fragments).drop("cloud")


def shadow_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate shadow pixels, found as local depressions in each scene's near-infrared reflectance."""
    return shadows.shadow_candidates(_scaled_nir_stack(spark, data_dir, SENSORS))


def match_cloud_shadows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the height and shadow offset that best match dark pixels for each Landsat cloud in the supplied masks."""
    sun_angles = landsat_scene_sun_angles(
        read_mtl(read_input(spark, data_dir, "scene_files"))
    )
    return class_mask.estimate_cloud_heights(
        _scaled_nir_stack(spark, data_dir, LANDSAT, "mask"), sun_angles
    )


def full_class_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final buffered mask tiles for all scenes, then read them back and return each pixel's class."""
    masks = class_mask.build_class_masks(*_read_scene_inputs(spark, data_dir))
    return class_mask.explode_mask_pixels(
        write_table(masks, fresh_folder(spark, "class-masks"))
    )


def process_landsat_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all Landsat-7 and Landsat-8 scenes as cloud-masked granules, reporting the reason for any rejection."""
    return _run_processing(spark, data_dir, ["l7", "l8"])


def process_sentinel_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all Sentinel-2 scenes as cloud-masked granules, reporting the reason for any rejection."""
    return _run_processing(spark, data_dir, ["sentinel"])


def process_band_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process Landsat scenes delivered as GeoTIFF band files and publish them as cloud-masked granules."""
    output_dir = fresh_folder(spark, "processing")
    scene_files = read_input(spark, data_dir, "scene_files")
    return processing.process_scene_files(
        scene_files, ["l7", "l8"], RUN_DAY, output_dir, f"{output_dir}/catalogue"
    )


def publish_buffered_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all scenes using per-pixel sun angles, with a 150 m cloud buffer and a 300 m shadow buffer.

    Returns each pixel in every scene's footprint, read back from its granule as the map server would see it.
    """
    output_dir = fresh_folder(spark, "processing")
    scene_inputs = _read_scene_inputs(spark, data_dir)
    sensors = [sensor.name for sensor in SENSORS]
    options = dict(settings=class_mask.BUFFERED_MASK_SETTINGS, local_sun=True)
    processing.process_scenes(
        *scene_inputs,
        sensors,
        RUN_DAY,
        output_dir,
        f"{output_dir}/catalogue",
        **options,
    )
    return processing.read_published_pixels(
        spectral_stack(*scene_inputs, local_sun=True), output_dir
    )


def compare_class_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-sensor confusion matrix of supplied versus detected classes, before buffering."""
    return class_mask.mask_agreement(*_read_scene_inputs(spark, data_dir))


def _run_processing(
    spark: SparkSession, data_dir: str, sensors: list[str]
) -> DataFrame:
    output_dir = fresh_folder(spark, "processing")
    return processing.process_scenes(
        *_read_scene_inputs(spark, data_dir),
        sensors,
        RUN_DAY,
        output_dir,
        f"{output_dir}/catalogue",
    )


def _read_scene_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "band_tiles", "scene_files")


def _read_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_tiles(
        read_input(spark, data_dir, "band_tiles"), layers_for_roles("mask")
    )


def _scaled_nir_stack(
    spark: SparkSession, data_dir: str, sensors: tuple[Sensor, ...], *extra_roles: str
) -> DataFrame:
    stack = calibrated_stack(
        *_read_scene_inputs(spark, data_dir),
        layers_for_roles("nir", *extra_roles, sensors=sensors),
    )
    return materialize(
        stack.select(
            *TILE_KEY,
            "pixel_m",
            scaled_reflectance_layer("nir").alias("nir"),
            *extra_roles,
        )
    )
