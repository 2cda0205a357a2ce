"""Jobs that process the GeoTIFF band files in scene folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.keys import evi_file_name, product_sensor
from verdance.functions.radiometry import is_obscured
from verdance.operators.imagery.bands import TILE_KEY, layers_for_roles
from verdance.operators.imagery.calibration import calibrated_stack
from verdance.operators.imagery.vegetation import EVI_ROLES, evi_tiles
from verdance.scaling.staging import materialize
from verdance.sensors import LANDSAT, by_sensor
from verdance.sources import geotiff
from verdance.sources.geotiff import GEOREFERENCE_COLUMNS
from verdance.sources.geotiff_writer import write_geotiffs
from verdance.sources.landsat_metadata import select_mtl_files
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.tables import write_table


def decode_band_files(band_files: DataFrame, output_dir: str) -> DataFrame:
    """Decode band files into the ``tiles`` table and return it. Corrupt files are listed in ``quarantine``."""
    decoded = geotiff.read_geotiffs(band_files)
    corrupt_files = decoded.filter(F.col("reason").isNotNull()).select(
        "product_id", "band", "reason"
    )
    write_table(corrupt_files, f"{output_dir}/quarantine")
    return write_table(geotiff.to_band_tiles(decoded), f"{output_dir}/tiles")


def write_evi_files(scene_files: DataFrame, output_dir: str) -> DataFrame:
    """Write each Landsat scene's cloud-masked EVI to ``evi/<product_id>/<file name>``, on the grid of its bands.

    Missing pixels are NaN, and no range mask is applied. Returns metadata and statistics read back from each output
    file, or the ``reason`` a scene was skipped. Skipped scenes are also listed in ``quarantine``.
    """
    layers = layers_for_roles(*EVI_ROLES, sensors=LANDSAT)
    is_required_band = by_sensor(
        lambda sensor: F.col("band").isin(
            [bands.get(sensor.name) for bands in layers.values()]
        )
    )
    decoded = geotiff.read_geotiffs(
        geotiff.select_band_files(scene_files).filter(is_required_band)
    )
    products = materialize(
        _validate_products(
            scene_files,
            decoded,
            resolve_uri_prefix(scene_files.sparkSession, f"{output_dir}/evi"),
        )
    )
    write_table(
        products.filter(F.col("reason").isNotNull()).select("product_id", "reason"),
        f"{output_dir}/quarantine",
    )

    def is_unobscured(_: Column, pixel_class: Column) -> Column:
        return pixel_class.isNull() | ~is_obscured(pixel_class)

    rasters = products.filter(F.col("reason").isNull()).select(
        "product_id", "uri", "place.*"
    )
    rasters = rasters.withColumns({"top": F.lit(0), "left": F.lit(0)})
    tiles = evi_tiles(
        calibrated_stack(geotiff.to_band_tiles(decoded), scene_files, layers),
        is_unobscured,
    )
    write_geotiffs(rasters, tiles.select(*TILE_KEY, "cells"), no_data=float("nan"))

    file_stats = (
        geotiff.read_geotiffs(rasters.select("product_id", "uri"), "float")
        .withColumn("evi", F.explode_outer("cells"))
        .groupBy("product_id", "width", "height", "epsg", "origin_x", "origin_y")
        .agg(F.count("evi").alias("n_values"), F.avg("evi").alias("mean_evi"))
    )
    return products.select("product_id", "reason", "file_name").join(
        file_stats, "product_id", "left"
    )


def _validate_products(
    scene_files: DataFrame, decoded: DataFrame, output_prefix: str
) -> DataFrame:
    product_id = F.col("product_id")
    readable_bands = (
        decoded.filter(F.col("reason").isNull() & F.col("cells").isNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_bands"),
            F.max(F.struct(*GEOREFERENCE_COLUMNS)).alias("place"),
        )
    )
    products = (
        scene_files.filter(F.col("file_name").endswith(geotiff.BAND_FILE_SUFFIX))
        .select("product_id")
        .distinct()
        .join(readable_bands, "product_id", "left")
        .join(
            select_mtl_files(scene_files).select(
                "product_id", F.lit(True).alias("has_metadata")
            ),
            "product_id",
            "left",
        )
    )
    is_missing_band = ~F.col("n_bands").eqNullSafe(len(EVI_ROLES))
    reason = F.when(is_missing_band, "bad_band").when(
        F.col("has_metadata").isNull(), "no_metadata"
    )
    file_name = F.when(
        reason.isNull(), evi_file_name(product_sensor(product_id), product_id)
    )
    uri = F.concat(F.lit(output_prefix), product_id, F.lit("/"), file_name)
    return products.select(
        "product_id",
        reason.alias("reason"),
        file_name.alias("file_name"),
        uri.alias("uri"),
        "place",
    )
