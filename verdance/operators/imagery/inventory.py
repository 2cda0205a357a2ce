"""Data quality, completeness and extent summaries of each scene's raw band tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.file_roles import normalize_band_name
from verdance.grids import TILE_SIZE
from verdance.operators.imagery.bands import TILE_KEY, is_valid_tile
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import by_sensor


def audit_tiles(band_tiles: DataFrame) -> DataFrame:
    """Count rows, valid, malformed and missing tiles, and fill pixels per product and stack band, even if absent."""
    non_fill_cells = F.array_remove(
        F.array_remove("cells", 0), by_sensor(lambda sensor: sensor.fill_count)
    )
    # With zeros removed, array_contains(0) is null exactly when the array has nulls, so only those few tiles are compacted.
    non_null_cells = F.when(
        F.array_contains("counts", 0).isNull(), F.array_compact("counts")
    ).otherwise(F.col("counts"))
    tile_stats = with_columns_no_pushdown(
        band_tiles, counts=F.when(is_valid_tile(), non_fill_cells)
    ).select(
        *TILE_KEY,
        "sensor",
        normalize_band_name(F.col("band")).alias("band"),
        (F.array_size("cells") - F.array_size(non_null_cells)).alias("n_fill"),
        F.array_min("counts").alias("min_count"),
        F.array_max("counts").alias("max_count"),
    )
    distinct_tiles = tile_stats.groupBy(*tile_stats.columns).agg(
        F.count("*").alias("n_rows")
    )
    expected_tile_count = (F.max("tile_y").cast("long") + 1) * (F.max("tile_x") + 1)
    totals = {
        "n_rows": F.sum("n_rows"),
        "n_sound": F.count("n_fill"),
        "n_broken": F.count("*") - F.count("n_fill"),
        "n_missing": expected_tile_count - F.count("*"),
        "n_fill": F.sum("n_fill"),
    }
    value_range = {"min_count": F.min("min_count"), "max_count": F.max("max_count")}
    metrics = F.struct(
        *(value.alias(name) for name, value in (totals | value_range).items())
    )
    products = (
        distinct_tiles.groupBy("product_id", "sensor", "band")
        .agg(metrics.alias("findings"))
        .groupBy("product_id", "sensor")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "findings"))).alias(
                "bands"
            )
        )
    )
    expected_bands = products.withColumn(
        "band", F.explode(by_sensor(lambda sensor: F.lit(list(sensor.stack_bands))))
    )
    band_metrics = expected_bands.withColumn(
        "findings", F.try_element_at("bands", "band")
    )
    return band_metrics.select("product_id", "band", "findings.*").fillna(
        0, subset=list(totals)
    )


def band_completeness(band_tiles: DataFrame) -> DataFrame:
    """Return each product and its sensor, with ``has_all_bands`` true if every stack band has a valid tile."""
    present = F.collect_set(F.when(is_valid_tile(), normalize_band_name(F.col("band"))))
    missing = F.array_except(
        by_sensor(lambda sensor: F.lit(list(sensor.stack_bands))), present
    )
    return band_tiles.groupBy("product_id", "sensor").agg(
        (F.size(missing) == 0).alias("has_all_bands")
    )


def working_grids(band_tiles: DataFrame) -> DataFrame:
    """Return each product's working grid: its georeference and the maximum ``height`` and ``width`` across its bands."""
    working_pixel_m = by_sensor(lambda sensor: sensor.pixel_m)

    def max_extent(tile_col: str, length_col: str) -> Column:
        return F.max(
            F.ceil(
                (F.col(tile_col) * TILE_SIZE + F.col(length_col))
                * F.col("pixel_m")
                / working_pixel_m
                - 0.5
            )
        ).cast("int")

    return band_tiles.groupBy(
        "product_id", "sensor", "epsg", "origin_x", "origin_y"
    ).agg(
        working_pixel_m.alias("pixel_m"),
        max_extent("tile_y", "h").alias("height"),
        max_extent("tile_x", "w").alias("width"),
    )
