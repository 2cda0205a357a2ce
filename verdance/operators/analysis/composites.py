"""Combine the granules that cover each pixel of the shared grid: mosaics, composites, change and trend.

All functions take distinct sound tiles. Tiles of one position are brought together before they are opened, so that
what is shuffled is tiles and per-pixel results, not every single value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.functions.pixels import (
    is_bit_set,
    indexes,
    pixel_x,
    pixel_y,
    int_divide,
    pack_bitmask,
)
from verdance.functions.radiometry import is_valid_evi, snap_to_zero
from verdance.grids import TILE_CELLS
from verdance.operators.analysis.granules import explode_valid_values
from verdance.scaling.lookup import aggregate_by_group_size, aggregate_with_salting
from verdance.scaling.percentiles import exact_percentile
from verdance.scaling.staging import with_columns_no_pushdown, repartition_by_keys

POSITION = ("tile_y", "tile_x")
PIXEL_KEY = (*POSITION, "spot")
COMPOSITE_LAYERS = ("n_values", "max_evi", "median_evi", "max_day")
DAYS_PER_YEAR = 365.25

Period = tuple[date, date]
"""A first day, and the day after the last."""


def is_captured_in(period: Period) -> Column:
    """Whether a row's ``capture_date`` lies in the period."""
    return (F.col("capture_date") >= period[0]) & (F.col("capture_date") < period[1])


def latest_mosaic(tiles: DataFrame) -> DataFrame:
    """One tile per position whose ``cells`` hold the valid value of the latest capture, then the greatest product.

    Per pixel, ``n_values`` counts the valid values, and ``layer`` is the key of the winning granule in ``sources``.
    A position without a valid value has no tile.
    """
    source = F.struct("capture_date", "product_id")
    layers = F.array_compact(F.array_distinct("layer"))

    def mosaic_tiles(ranked: DataFrame) -> DataFrame:
        sources = F.map_from_arrays(
            layers, F.transform(layers, lambda layer: F.col("granules")[layer])
        )
        return ranked.select(
            *POSITION, "cells", "layer", sources.alias("sources"), "n_values"
        )

    def gathered(tiles: DataFrame) -> DataFrame:
        def value_at(layer: Column, spot: Column) -> Column:
            return F.get(F.get("stack", layer), spot)

        def valid_layers(spot: Column) -> Column:
            return F.filter("layers", lambda layer: is_valid_evi(value_at(layer, spot)))

        latest_first = F.sort_array(
            F.collect_list(F.struct(source.alias("source"), "cells")), asc=False
        )
        stacks = (
            _drop_empty_tiles(tiles).groupBy(*POSITION).agg(latest_first.alias("stack"))
        )
        stacks = with_columns_no_pushdown(
            stacks,
            granules=F.col("stack.source"),
            layers=indexes(F.size("stack")),
            stack=F.col("stack.cells"),
        )
        top = {
            "cells": F.transform(
                "valid", lambda valid, spot: value_at(F.get(valid, 0), spot)
            ),
            "layer": F.transform("valid", lambda valid: F.get(valid, 0)),
            "n_values": F.transform("valid", _count_or_null),
        }
        opened = with_columns_no_pushdown(
            stacks, valid=F.transform(indexes(TILE_CELLS), valid_layers)
        )
        return mosaic_tiles(opened.withColumns(top))

    def scattered(tiles: DataFrame) -> DataFrame:
        winners = (
            explode_valid_values(tiles)
            .groupBy(*PIXEL_KEY)
            .agg(
                F.max_by("evi", source).alias("cells"),
                F.max(source).alias("granules"),
                F.count("*").alias("n_values"),
            )
        )
        layer = F.transform(
            "granules",
            lambda granule: (F.array_position("granules", granule) - 1).cast("int"),
        )
        return mosaic_tiles(_pack_tiles(winners, POSITION).withColumn("layer", layer))

    return aggregate_by_group_size(tiles, POSITION, gathered, scattered)


def explode_mosaic(mosaic: DataFrame) -> DataFrame:
    """Each pixel of a mosaic with its ``evi``, and the ``capture_date`` and ``product_id`` that it comes from."""
    counts = [name for name in mosaic.columns if name == "n_values"]
    pixels = explode_tiles(
        mosaic.withColumnRenamed("cells", "evi"), ["evi", "layer", *counts]
    )
    return pixels.withColumn("source", F.col("sources")[F.col("layer")]).select(
        "y", "x", "evi", "source.*", *counts
    )


def split_mosaic_by_granule(mosaic: DataFrame) -> DataFrame:
    """A mosaic taken apart into what shows of each granule, so that it can be merged with further tiles."""
    shown = F.zip_with(
        "cells", "layer", lambda value, layer: F.when(layer == F.col("number"), value)
    )
    granules = mosaic.select("*", F.explode("sources").alias("number", "source"))
    return granules.select(*POSITION, "source.*", shown.alias("cells"))


def monthly_composites(tiles: DataFrame) -> DataFrame:
    """One tile per month and position, with an array for each of :data:`COMPOSITE_LAYERS`.

    They hold the number of valid values, the greatest, their exact median, and the earliest day of the greatest.
    A month and position without a valid value has no tile.
    """
    keys = ["year_month", *POSITION]

    def gathered(tiles: DataFrame) -> DataFrame:
        def values_at(spot: Column) -> Column:
            return F.transform("stack", lambda cells: F.get(cells, spot))

        def greatest_first(spot: Column) -> Column:
            return F.sort_array(F.filter(values_at(spot), is_valid_evi), asc=False)

        def median(valid: Column) -> Column:
            upper, lower = (
                F.get(valid, int_divide(F.size(valid) - less, 2)).cast("double")
                for less in (1, 0)
            )
            return (upper + lower) / 2

        def max_day(valid: Column, spot: Column) -> Column:
            return F.get(
                "days",
                F.array_position(values_at(spot), F.get(valid, 0)).cast("int") - 1,
            )

        earliest_first = F.sort_array(
            F.collect_list(F.struct("capture_date", "cells"))
        ).alias("stack")
        stacks = _drop_empty_tiles(tiles).groupBy(*keys).agg(earliest_first)
        stacks = with_columns_no_pushdown(
            stacks, days=F.col("stack.capture_date"), stack=F.col("stack.cells")
        )
        return with_columns_no_pushdown(
            stacks, valid=F.transform(indexes(TILE_CELLS), greatest_first)
        ).select(
            *keys,
            F.transform("valid", _count_or_null).alias("n_values"),
            F.transform("valid", lambda valid: F.get(valid, 0)).alias("max_evi"),
            F.transform("valid", median).alias("median_evi"),
            F.transform("valid", max_day).alias("max_day"),
        )

    def scattered(tiles: DataFrame) -> DataFrame:
        values = explode_valid_values(tiles)
        pixel = [*keys, "spot"]
        totals = values.groupBy(*pixel).agg(
            F.count("*").alias("n_values"),
            F.max("evi").alias("max_evi"),
            F.min_by("capture_date", F.struct(-F.col("evi"), "capture_date")).alias(
                "max_day"
            ),
        )
        medians = exact_percentile(values, pixel, "evi", 0.5).withColumnRenamed(
            "percentile", "median_evi"
        )
        return _pack_tiles(totals.join(medians, pixel), keys)

    return aggregate_by_group_size(
        tiles.withColumn("year_month", month_key(F.col("capture_date"))),
        keys,
        gathered,
        scattered,
    )


def explode_tiles(tiles: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Tiles as rows at ``y`` and ``x``, for the pixels at which the first of their array columns has a value."""
    spots = tiles.withColumn("spot", F.explode(indexes(TILE_CELLS)))
    pixels = spots.withColumns({name: F.get(name, F.col("spot")) for name in layers})
    return _to_pixel_coordinates(pixels.filter(F.col(layers[0]).isNotNull()))


def change_map(
    tiles: DataFrame, before: Period, after: Period, min_change: float = 0.1
) -> DataFrame:
    """Each pixel's mean in two periods, and whether the difference is a ``gain``, a ``loss`` or ``stable``."""
    in_either = tiles.filter(is_captured_in(before) | is_captured_in(after))
    has_both = F.bool_or(is_captured_in(before)) & F.bool_or(is_captured_in(after))
    early, late = (
        F.when(is_captured_in(period), F.col("evi")) for period in (before, after)
    )

    def pixel_means(chosen: DataFrame, together: list[str]) -> DataFrame:
        return (
            explode_valid_values(repartition_by_keys(chosen, *together))
            .groupBy(*PIXEL_KEY)
            .agg(
                F.count(early).alias("n_before"),
                F.count(late).alias("n_after"),
                F.avg(early).alias("evi_before"),
                F.avg(late).alias("evi_after"),
            )
        )

    means = aggregate_with_salting(
        in_either, POSITION, has_both, "product_id", pixel_means
    )
    change = F.col("evi_after") - F.col("evi_before")
    kind = (
        F.when(change > min_change, "gain")
        .when(change < -min_change, "loss")
        .otherwise("stable")
    )
    return _to_pixel_coordinates(
        means.filter(change.isNotNull()).withColumn("change_kind", kind)
    )


def pixel_trends(tiles: DataFrame, min_days: int = 10) -> DataFrame:
    """The least-squares line through the history of each pixel that is valid on at least ``min_days`` dates.

    To count distinct dates without shuffling values, each date's tiles are merged into a mask of one bit per pixel.
    """
    spot, day = F.col("spot"), F.col("capture_date")
    evi = F.get("cells", spot)
    words = {
        f"word_{number}": word
        for number, word in enumerate(pack_bitmask("cells", is_valid_evi))
    }
    merged = (F.min("part").alias("part"), F.array(*map(F.bit_or, words)).alias("mask"))

    def fit(chosen: DataFrame, together: list[str]) -> DataFrame:
        masks = (
            chosen.withColumns(words)
            .groupBy(*POSITION, day)
            .agg(*merged)
            .drop("capture_date")
        )
        rows = chosen.select(*POSITION, "part", day, "cells").unionByName(
            masks, allowMissingColumns=True
        )
        spots = repartition_by_keys(rows, *together).withColumn(
            "spot", F.explode(indexes(TILE_CELLS))
        )
        return (
            spots.filter(is_valid_evi(evi) | is_bit_set("mask", spot))
            .groupBy(*PIXEL_KEY)
            .agg(
                F.count(evi).alias("n_values"),
                F.avg(evi).alias("mean_evi"),
                snap_to_zero(F.regr_slope(evi, F.unix_date(day)) * DAYS_PER_YEAR).alias(
                    "slope_per_year"
                ),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
                F.count_if(day.isNull()).alias("n_days"),
            )
        )

    trends = aggregate_with_salting(
        tiles, POSITION, F.count_distinct(day) >= min_days, "product_id", fit
    )
    return _to_pixel_coordinates(
        trends.filter(F.col("n_days") >= min_days).drop("n_days")
    )


def _drop_empty_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.filter(F.exists("cells", is_valid_evi))


def _count_or_null(items: Column) -> Column:
    return F.when(F.size(items) > 0, F.size(items).cast("long"))


def _pack_tiles(spots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per tile, with an array in place of each further column."""
    layers = spots.drop(*keys, "spot").columns
    found = F.map_from_entries(
        F.collect_list(F.struct("spot", F.struct(*layers)))
    ).alias("found")
    pixels = F.transform(
        indexes(TILE_CELLS), lambda spot: F.try_element_at("found", spot)
    )
    tiles = with_columns_no_pushdown(spots.groupBy(*keys).agg(found), pixels=pixels)
    return tiles.select(*keys, *(f"pixels.{name}" for name in layers))


def _to_pixel_coordinates(pixels: DataFrame) -> DataFrame:
    """``y`` and ``x`` in place of a tile position and a spot."""
    spot = F.col("spot")
    renamed = {"tile_y": pixel_y(spot).alias("y"), "tile_x": pixel_x(spot).alias("x")}
    return pixels.select(
        *(renamed.get(name, name) for name in pixels.columns if name != "spot")
    )
