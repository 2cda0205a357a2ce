"""Prepare and write granules for the map server, and add them to its catalogue only after they are stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import pixels
from verdance.functions.keys import granule_file_name, product_scene_id, product_sensor
from verdance.grids import (
    GRANULE_BLOCK_SIZE,
    NO_DATA,
    OVERVIEW_FACTORS,
    PIXELS_PER_DEGREE,
    TILE_SIZE,
    WGS84_EPSG,
)
from verdance.operators.acquisition.catalogue import with_published_flag
from verdance.operators.analysis import granules
from verdance.operators.imagery.bands import TILE_KEY
from verdance.scaling.staging import materialize, materialize_and_measure
from verdance.sources.catalogue_index import CatalogueIndex
from verdance.sources.geotiff_writer import write_geotiffs
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.tables import append_missing, write_table

MAP_ROOT = "/srv/maps/evi"
"""Root of the monthly folders on the map server. Only used in catalogue values; jobs never write to this path."""

CATALOGUE_COLUMNS = ("file_location", "capture_date", "uri")

_STATISTICS = dict(
    n_valid="count",
    min_evi="minimum",
    max_evi="maximum",
    mean_evi="mean",
    stddev_evi="stddev",
)


def write_granules(tiles: DataFrame, extents: DataFrame, folder: str) -> DataFrame:
    """Write range-masked tiles to one ``<folder>/<product_id>/<file name>`` per granule and return the file metadata.

    ``extents`` holds each granule's extent; its rows are returned with the file name, ``uri``, origin and
    statistics. Each file is a GeoTIFF with embedded overviews and statistics. Products of the same scene share a
    file name, so each gets its own folder. Rewriting a granule produces an identical file.
    """
    product_id = F.col("product_id")
    file_name = granule_file_name(product_sensor(product_id), product_id)
    file_columns = {
        "file_name": file_name,
        "uri": F.concat(
            F.lit(resolve_uri_prefix(tiles.sparkSession, folder)),
            product_id,
            F.lit("/"),
            file_name,
        ),
        "epsg": F.lit(WGS84_EPSG),
        "origin_x": pixels.x_to_longitude(F.col("left")),
        "origin_y": pixels.y_to_latitude(F.col("top")),
        "scale_x": F.lit(1 / PIXELS_PER_DEGREE),
        "scale_y": F.lit(1 / PIXELS_PER_DEGREE),
    }
    written = write_geotiffs(
        extents.withColumns(file_columns), tiles, NO_DATA, OVERVIEW_FACTORS
    )
    origin_columns = (F.col("origin_x").alias("west"), F.col("origin_y").alias("north"))
    statistics = (
        F.col("summary")[field].alias(name) for name, field in _STATISTICS.items()
    )
    return written.select(
        *extents.columns, "file_name", "uri", *origin_columns, *statistics
    )


def geoprocess_granules(evi_tiles: DataFrame, output_dir: str) -> DataFrame:
    """Write every granule with at least one complete tile under ``granules``, and record the rest in ``unusable``."""
    complete_tiles = evi_tiles.filter(granules.is_complete_tile()).select(
        *TILE_KEY, "cells"
    )
    written = write_granules(
        granules.mask_invalid_values(complete_tiles),
        granules.granule_extents(complete_tiles),
        f"{output_dir}/granules",
    )
    unusable = (
        evi_tiles.select("product_id")
        .distinct()
        .join(written, "product_id", "left_anti")
    )
    write_table(unusable, f"{output_dir}/unusable")
    n_blocks = F.ceil(F.col("width") / GRANULE_BLOCK_SIZE) * F.ceil(
        F.col("height") / GRANULE_BLOCK_SIZE
    )
    extent_columns = (
        "width",
        "height",
        "west",
        "north",
        n_blocks.cast("int").alias("n_blocks"),
    )
    return written.select("product_id", "file_name", *extent_columns, *_STATISTICS)


def add_to_catalogue(
    df: DataFrame, catalogue_dir: str, folder: str | None = None
) -> None:
    """Append the rows not yet in the catalogue. If all are in one ``folder``, pass it to read only its existing rows.

    ``file_location`` is the path at which the map server serves a scene. For granules stored as files, ``uri`` is
    the storage location, so two products of the same scene get separate rows.
    """
    columns = [name for name in CATALOGUE_COLUMNS if name in df.columns]
    folder_filter = (
        None if folder is None else F.col("file_location").startswith(f"{folder}/")
    )
    append_missing(
        df.select(*columns).distinct(), catalogue_dir, columns, folder_filter
    )


def granule_path(run_day: date) -> Column:
    """Return the granule path relative to the map server root. It uses the processing month, not the capture month."""
    return F.concat(
        F.lit(f"{run_day:%Y%m}/"),
        granule_file_name(F.col("sensor"), F.col("product_id")),
    )


def publish_granules(
    evi_tiles: DataFrame,
    run_day: date,
    tiles_dir: str,
    catalogue_dir: str,
    map_root: str = MAP_ROOT,
) -> DataFrame:
    """Write range-masked tiles, keyed by product, to the run day's month partition, then catalogue their granules.

    A product's status is ``added``, ``republished`` if its scene was already in the catalogue, or ``failed`` if it
    has no complete tile. Both steps append only missing rows, so reruns and restarts are idempotent. The check reads
    only the stored tiles for this run's capture dates and the catalogue rows for this month. For a large catalogue,
    earlier publications are looked up in an index stored in ``_catalogue_index`` next to the tiles.
    """
    spark = evi_tiles.sparkSession
    tiles = materialize(
        granules.mask_invalid_values(granules.distinct_complete_tiles(evi_tiles))
    )
    products = (
        evi_tiles.select("product_id", "sensor", "capture_date")
        .distinct()
        .join(
            tiles.groupBy("product_id").agg(F.count("*").alias("n_tiles")),
            "product_id",
            "left",
        )
        .withColumn("scene_id", product_scene_id(F.col("sensor"), F.col("product_id")))
    )
    has_tiles = F.col("n_tiles").isNotNull()
    existing_entries = CatalogueIndex(
        spark, catalogue_dir, f"{tiles_dir}/_catalogue_index"
    ).rows_for(products)
    outcomes = with_published_flag(products, existing_entries).select(
        "product_id",
        "scene_id",
        "capture_date",
        F.coalesce("n_tiles", F.lit(0)).alias("n_tiles"),
        F.when(~has_tiles, "failed")
        .when(F.col("is_published"), "republished")
        .otherwise("added")
        .alias("status"),
        F.when(has_tiles, F.concat(F.lit(f"{map_root}/"), granule_path(run_day))).alias(
            "file_location"
        ),
    )
    outcomes, metrics = materialize_and_measure(
        outcomes, days=F.collect_set("capture_date")
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in metrics["days"])
    date_filter = F.expr(f"capture_date IN ({date_literals or 'NULL'})")
    block_row_key = (
        "product_id",
        F.floor(F.col("tile_y") * TILE_SIZE / GRANULE_BLOCK_SIZE),
    )
    append_missing(
        tiles,
        f"{tiles_dir}/processing_month={run_day:%Y%m}",
        TILE_KEY,
        date_filter,
        together=block_row_key,
    )
    add_to_catalogue(
        outcomes.filter(F.col("status") != "failed"),
        catalogue_dir,
        f"{map_root}/{run_day:%Y%m}",
    )
    return outcomes
