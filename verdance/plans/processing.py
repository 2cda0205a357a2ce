"""Process raw bands into published, cloud-free EVI granules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions import pixels
from verdance.functions.keys import (
    product_id_from_folder,
    product_scene_id,
    product_sensor,
)
from verdance.functions.paths import join_path
from verdance.functions.radiometry import is_obscured, is_valid_evi
from verdance.grids import NO_DATA, TILE_SIZE
from verdance.operators.acquisition.transfers import LANDING, classify_landed_files
from verdance.operators.analysis.composites import explode_tiles
from verdance.operators.imagery.bands import TILE_KEY
from verdance.operators.imagery.blocks import pack_tiles
from verdance.operators.imagery.inventory import band_completeness
from verdance.operators.imagery.warp import (
    wrap_antimeridian,
    target_pixels,
    warped_extents,
)
from verdance.operators.masking.class_mask import MaskSettings, classify
from verdance.operators.masking.cloud_detection import (
    complete_pixels,
    spectral_calibration,
    spectral_stack,
)
from verdance.plans.publishing import (
    MAP_ROOT,
    add_to_catalogue,
    granule_path,
    write_granules,
)
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize, run_concurrently
from verdance.sensors import SENTINEL, Sensor, get_sensors
from verdance.sources import geotiff, scene_folders, storage
from verdance.sources.landsat_metadata import select_mtl_files
from verdance.sources.object_store import list_objects_in_folders, list_objects
from verdance.sources.sentinel_metadata import read_tile_xml
from verdance.sources.tables import append_missing, read_table

_FINISHED = "product_id string, granule string, n_pixels bigint, n_masked bigint, mean_evi double, uri string"


def process_scenes(
    band_tiles: DataFrame,
    scene_files: DataFrame,
    sensors: str | Sequence[str],
    run_day: date,
    output_dir: str,
    catalogue_dir: str,
    *,
    settings: MaskSettings = MaskSettings(),
    local_sun: bool = False,
    map_root: str = MAP_ROOT,
) -> DataFrame:
    """Calibrate, mask, warp and publish every product of the given sensors, and return the outcome per product.

    ``settings`` holds the mask's margins and thresholds; by default there are no margins. With ``local_sun``,
    Landsat calibration uses a per-pixel sun elevation.

    Products that cannot be processed are written to ``quarantine`` with a ``reason`` and retried on the next run.
    The rest are written under ``granules/<processing month>``, then added to the catalogue, and finally recorded
    in ``finished`` with their file ``uri``. Products whose metadata lacks the sun position are listed in
    ``metadata_report``. Every step is idempotent, and a restart skips finished products.
    """
    spark = band_tiles.sparkSession
    selected_sensors = get_sensors(sensors)
    input_tiles = band_tiles.filter(
        F.col("sensor").isin([sensor.name for sensor in selected_sensors])
    )
    pending = _exclude_published(input_tiles, output_dir)
    validated, calibration = run_concurrently(
        spark,
        lambda: LookupTable(
            _validate_products(pending, scene_files, selected_sensors), ["product_id"]
        ),
        lambda: spectral_calibration(scene_files, selected_sensors, local_sun),
    )
    tiles = validated.part(F.isnull("reason")).join(input_tiles, "left_semi")
    stack = materialize(
        spectral_stack(
            tiles,
            scene_files,
            selected_sensors,
            local_sun=local_sun,
            calibration=calibration,
        )
    )
    classified_tiles, scenes = classify(
        stack, scene_files, selected_sensors, settings, with_index=True
    )
    written = _write_cloud_free_granules(
        classified_tiles, f"{output_dir}/granules/{run_day:%Y%m}"
    )
    products = materialize(
        _summarize_product_outcomes(validated.table, scenes.table, written, run_day)
    )

    scene_day = F.substring(
        product_scene_id(F.col("sensor"), F.col("product_id")), -8, 8
    )
    catalogue_columns = {
        "file_location": F.concat(F.lit(f"{map_root}/"), "granule"),
        "capture_date": F.try_to_timestamp(scene_day, F.lit("yyyyMMdd")).cast("date"),
    }
    published = products.filter(F.isnull("reason"))
    already_published = read_published_products(spark, output_dir)
    run_concurrently(
        spark,
        lambda: add_to_catalogue(
            published.withColumns(catalogue_columns),
            catalogue_dir,
            f"{map_root}/{run_day:%Y%m}",
        ),
        lambda: _report(
            published.select("product_id", "finding").dropna(),
            run_day,
            f"{output_dir}/metadata_report",
        ),
        lambda: _report(
            products.select("product_id", "reason").dropna(),
            run_day,
            f"{output_dir}/quarantine",
        ),
    )
    published.select(*already_published.columns).write.mode("append").parquet(
        f"{output_dir}/finished"
    )
    skipped = already_published.join(
        input_tiles.select("product_id").distinct(), "product_id", "left_semi"
    )
    outcomes = products.select("product_id", "reason", *already_published.columns[1:])
    return outcomes.unionByName(skipped, allowMissingColumns=True).drop("uri")


def process_scene_files(
    scene_files: DataFrame,
    sensors: str | Sequence[str],
    run_day: date,
    output_dir: str,
    catalogue_dir: str,
    **options,
) -> DataFrame:
    """Run :func:`process_scenes` on the products that have GeoTIFF band files in ``scene_files``."""
    sensor_names = [sensor.name for sensor in get_sensors(sensors)]
    files = geotiff.select_band_files(scene_files).filter(
        F.col("sensor").isin(sensor_names)
    )
    tiles = _decode_band_files(
        _exclude_published(files, output_dir), files, run_day, output_dir
    )
    return process_scenes(
        tiles, scene_files, sensor_names, run_day, output_dir, catalogue_dir, **options
    )


def process_landed_scenes(
    spark: SparkSession,
    landing_dir: str,
    sensors: str | Sequence[str],
    run_day: date,
    output_dir: str,
    catalogue_dir: str,
    scenes: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Run :func:`process_scenes` on the scene folders downloaded to ``landing_dir``.

    Only the folders of ``sensors`` are listed, further limited to the ``sensor`` and ``scene_folder`` pairs in
    ``scenes`` if given. Files of finished products are never opened. Every non-empty folder gets an outcome row.
    """
    sensor_names = [sensor.name for sensor in get_sensors(sensors)]
    if scenes is None:
        listing = list_objects(spark, landing_dir, sensor_names)
    else:
        folder = join_path(F.col("sensor"), F.col("scene_folder"))
        folders = scenes.filter(F.col("sensor").isin(sensor_names)).withColumn(
            "folder", folder
        )
        listing = list_objects_in_folders(
            folders, F.lit(storage.resolve_uri_prefix(spark, landing_dir))
        )
    object_key = join_path(F.col("bucket_name"), F.col("object_key"))
    landed = listing.withColumns(
        {"object_key": object_key, "bucket_name": F.lit(LANDING)}
    )
    files = classify_landed_files(landed, sentinel_geotiffs=True)
    files = files.withColumn(
        "product_id", product_id_from_folder(F.col("scene_folder"))
    )
    pending = materialize(_exclude_published(files, output_dir))
    tiles = _decode_band_files(
        scene_folders.read_band_files(pending, landing_dir), files, run_day, output_dir
    )
    metadata = materialize(scene_folders.read_metadata_files(pending, landing_dir))
    return process_scenes(
        tiles, metadata, sensor_names, run_day, output_dir, catalogue_dir, **options
    )


def read_published_products(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the products published to ``output_dir`` so far."""
    return read_table(spark, f"{output_dir}/finished", _FINISHED)


def read_published_pixels(stack: DataFrame, output_dir: str) -> DataFrame:
    """Read the published granules and return ``evi`` for each shared-grid pixel within a complete source pixel.

    ``stack`` is the spectral stack the granules were built from. ``evi`` is null where a granule has no data.
    """
    files = read_published_products(stack.sparkSession, output_dir).select(
        "product_id", "uri"
    )
    top = pixels.latitude_to_y(F.col("origin_y")).cast("int")
    left = pixels.longitude_to_x(F.col("origin_x")).cast("int")
    granules = geotiff.read_geotiffs(files, "float").select(
        "product_id",
        (F.col("tile_y") + pixels.int_divide(top, TILE_SIZE)).alias("tile_y"),
        wrap_antimeridian(
            F.col("tile_x") + pixels.int_divide(left, TILE_SIZE), TILE_SIZE
        ).alias("tile_x"),
        F.col("cells").alias("evi"),
    )
    covered = complete_pixels(target_pixels(stack)).withColumn(
        "covered", F.lit(1).cast("tinyint")
    )
    joined = pack_tiles(covered, ["covered"]).join(
        granules.hint("merge"), list(TILE_KEY)
    )
    evi = F.when(F.col("evi") != NO_DATA, F.col("evi"))
    return explode_tiles(joined, ["covered", "evi"]).select(
        "product_id", "y", "x", evi.alias("evi")
    )


def _exclude_published(df: DataFrame, output_dir: str) -> DataFrame:
    if not storage.exists(df.sparkSession, f"{output_dir}/finished"):
        return df
    published_ids = read_published_products(df.sparkSession, output_dir).select(
        "product_id"
    )
    return lookup_join(df, published_ids, ["product_id"], "left_anti")


def _decode_band_files(
    band_files: DataFrame, products: DataFrame, run_day: date, output_dir: str
) -> DataFrame:
    """Decode band files into tiles, and record unreadable files in ``damaged_files``.

    A placeholder row with null cells is added for each of ``products``, so it gets an outcome even with no readable file.
    """
    decoded = geotiff.read_geotiffs(band_files)
    _report(
        decoded.select("product_id", "band", "reason").dropna(),
        run_day,
        f"{output_dir}/damaged_files",
    )
    placeholders = products.select("product_id", "sensor")
    return geotiff.to_band_tiles(decoded).unionByName(
        placeholders, allowMissingColumns=True
    )


def _report(df: DataFrame, run_day: date, path: str) -> None:
    report_df = df.select(F.lit(run_day).alias("run_day"), "*")
    append_missing(
        report_df, path, report_df.columns, within=F.col("run_day") == run_day
    )


def _validate_products(
    band_tiles: DataFrame, scene_files: DataFrame, sensors: Sequence[Sensor]
) -> DataFrame:
    """Check each product for missing bands or metadata, and return its rejection ``reason`` (null if valid)."""
    metadata = select_mtl_files(scene_files).select(
        "product_id", F.lit(False).alias("is_xml")
    )
    if SENTINEL in sensors:
        valid_xml = read_tile_xml(scene_files).filter(F.col("grids").isNotNull())
        metadata = metadata.union(valid_xml.select("product_id", F.lit(True)))
    products = band_completeness(band_tiles).withColumn(
        "is_xml", F.col("sensor") == SENTINEL.name
    )
    joined = products.join(
        metadata.withColumn("has_metadata", F.lit(True)),
        ["product_id", "is_xml"],
        "left",
    )
    reason = F.when(~F.col("has_all_bands"), "missing_band").when(
        F.col("has_metadata").isNull(), "no_metadata"
    )
    return joined.select("product_id", reason.alias("reason"))


def _write_cloud_free_granules(classified_tiles: DataFrame, folder: str) -> DataFrame:
    """Warp and write the EVI of classified tiles. The class mask is reduced to two counts per tile before materializing."""
    counts = {
        "n_pixels": F.size(F.array_compact("mask")),
        "n_masked": F.size(F.filter("mask", is_obscured)),
    }
    tiles = materialize(
        classified_tiles.withColumns(counts).drop("mask"), as_dealt=True
    )
    evi = F.get("evi", F.col("spot"))
    warped = target_pixels(tiles, wrap=False).withColumn(
        "cells", F.when(is_valid_evi(evi), evi)
    )
    extents = warped_extents(tiles, *(F.sum(name).alias(name) for name in counts))
    return write_granules(pack_tiles(warped, ["cells"]), extents, folder)


def _summarize_product_outcomes(
    validated: DataFrame, scenes: DataFrame, written: DataFrame, run_day: date
) -> DataFrame:
    """Merge all step results per product in a single shuffle. Each row has either a ``granule`` or a ``reason``."""
    files = written.select("product_id", "n_pixels", "n_masked", "mean_evi", "uri")
    combined = validated.unionByName(
        scenes.select("product_id", "finding"), True
    ).unionByName(files, True)
    products = combined.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    return products.withColumn(
        "sensor", product_sensor(F.col("product_id"))
    ).withColumns(
        {
            "granule": F.when(F.isnotnull("uri"), granule_path(run_day)),
            "reason": F.when(F.isnull("uri"), F.coalesce("reason", F.lit("no_pixels"))),
        }
    )
