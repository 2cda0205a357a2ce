"""Zonal statistics over the pixels whose centres lie inside, or on the boundary of, a field or country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions import pixels, planar
from verdance.functions.keys import month_key
from verdance.functions.planar import BBOX_COLUMNS, BoundingBox, Edge
from verdance.functions.radiometry import is_valid_evi
from verdance.grids import CLEAR, CLOUD, SHADOW, TILE_SIZE, TILE_CELLS, WATER
from verdance.operators.analysis.composites import POSITION
from verdance.operators.analysis.granules import distinct_complete_tiles
from verdance.operators.imagery.bands import GEOREFERENCE, TILE_KEY
from verdance.operators.imagery.warp import with_tile_bounds
from verdance.operators.spatial.coverage import country_outlines
from verdance.operators.spatial.projection import (
    FALSE_EASTING_M,
    with_pixel_lon_lat,
    with_utm,
)
from verdance.operators.spatial.shapes import SHAPE_COLUMNS
from verdance.operators.spatial.spatial_join import (
    BoxIndex,
    ZoneIndex,
    piece_contains_point,
)
from verdance.scaling.lookup import (
    LookupTable,
    aggregate_by_group_size,
    lookup_join,
    aggregate_with_salting,
)
from verdance.scaling.percentiles import exact_percentile, median_of_sorted
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize,
    repartition_by_keys,
)

# Conservative values: an upper bound on metres per degree and a lower bound on the Earth's radius.
_METRES_PER_DEGREE = 113_000.0
_EARTH_RADIUS_M = 6_300_000.0


def store_field_boxes(fields: DataFrame) -> BoxIndex:
    """Build a bounding-box index of the fields that can be reused across raster joins."""
    return BoxIndex(fields.select("field_id", *SHAPE_COLUMNS))


def join_tiles_to_fields(
    evi_tiles: DataFrame, fields: BoxIndex, *, are_sound: bool = False
) -> DataFrame:
    """Join each distinct complete tile to every field that has pixels in it; ``spots`` holds those pixel indexes.

    A field is rasterised once per tile position that has imagery, however many granules cover it. Set ``are_sound``
    if the tiles already come from :func:`distinct_complete_tiles`, to skip a second deduplication shuffle.
    """

    def clipped_pixel_range(low: Column, high: Column, tile_column: str) -> Column:
        start = F.col(tile_column) * TILE_SIZE
        return pixels.pixel_indexes_between(
            F.greatest(low - 1e-6, start), F.least(high + 1e-6, start + TILE_SIZE)
        )

    def rasterise_row(y: Column) -> Column:
        def is_covered(x: Column) -> Column:
            return planar.covers_point(
                F.col("edges"),
                pixels.x_to_longitude(x + 0.5),
                pixels.y_to_latitude(y + 0.5),
            )

        return F.transform(
            F.filter("columns", is_covered), lambda x: pixels.index_in_tile(y, x)
        )

    bbox = BoundingBox.of()
    pixel_windows = with_columns_no_pushdown(
        BoxIndex(_tile_bounds(evi_tiles))
        .join(fields)
        .select("a.tile_y", "a.tile_x", "b.*"),
        lines=clipped_pixel_range(
            pixels.latitude_to_y(bbox.ymax), pixels.latitude_to_y(bbox.ymin), "tile_y"
        ),
        columns=clipped_pixel_range(
            pixels.longitude_to_x(bbox.xmin), pixels.longitude_to_x(bbox.xmax), "tile_x"
        ),
    )
    rasterised = with_columns_no_pushdown(
        pixel_windows, spots=F.flatten(F.transform("lines", rasterise_row))
    )
    footprints = LookupTable(
        rasterised.filter(F.size("spots") > 0).select(*POSITION, "field_id", "spots"),
        POSITION,
    )
    if are_sound:
        return footprints.join(evi_tiles)
    # Most tiles in a scene overlap no field, so drop them with a semi join before deduplicating.
    return footprints.join(
        distinct_complete_tiles(footprints.join(evi_tiles, "left_semi"))
    )


def explode_covered_values(zone_tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per pixel index in ``spots``, with its ``evi``, or null if the value is invalid."""
    value = F.get("cells", F.col("spot"))
    exploded = zone_tiles.withColumn("spot", F.explode("spots"))
    return exploded.withColumn(
        "evi", F.when(is_valid_evi(value), value.cast("double"))
    ).drop("cells", "spots")


def field_statistics(field_tiles: DataFrame) -> DataFrame:
    """Compute pixel counts and EVI statistics, including the exact median, per field and granule.

    ``field_tiles`` is the output of :func:`join_tiles_to_fields`.
    """
    keys = ["field_id", "product_id", "capture_date"]
    evi = F.col("evi")
    valid_values = F.filter(
        F.transform("spots", lambda pixel_index: F.get("cells", pixel_index)),
        is_valid_evi,
    )
    tile_values = materialize(
        field_tiles.select(
            *keys,
            *POSITION,
            F.size("spots").alias("n_pixels"),
            valid_values.alias("values"),
        )
    )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        def mean_of(func) -> Column:
            return F.try_divide(
                F.aggregate("values", F.lit(0.0), lambda acc, x: acc + func(x)),
                F.size("values"),
            )

        sorted_values = F.sort_array(F.flatten(F.collect_list("values"))).cast(
            "array<double>"
        )
        groups = df.groupBy(*keys).agg(
            F.sum("n_pixels").alias("n_pixels"), sorted_values.alias("values")
        )
        return with_columns_no_pushdown(
            groups, mean_evi=mean_of(lambda value: value)
        ).select(
            *keys,
            "n_pixels",
            F.size("values").cast("long").alias("n_valid"),
            "mean_evi",
            median_of_sorted(F.col("values")).alias("median_evi"),
            F.array_min("values").alias("min_evi"),
            F.array_max("values").alias("max_evi"),
            F.sqrt(mean_of(lambda value: (value - F.col("mean_evi")) ** 2)).alias(
                "stddev_evi"
            ),
        )

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*",
            F.posexplode_outer(F.col("values").cast("array<double>")).alias("n", "evi"),
        )
        stats = exploded.groupBy(*keys).agg(
            F.sum(F.when(F.coalesce("n", F.lit(0)) == 0, F.col("n_pixels"))).alias(
                "n_pixels"
            ),
            F.count(evi).alias("n_valid"),
            F.avg(evi).alias("mean_evi"),
            F.min(evi).alias("min_evi"),
            F.max(evi).alias("max_evi"),
            F.stddev_pop(evi).alias("stddev_evi"),
        )
        medians = exact_percentile(exploded, keys, "evi", 0.5).withColumnRenamed(
            "percentile", "median_evi"
        )
        return stats.join(medians, keys, "left")

    return aggregate_by_group_size(
        tile_values, keys, aggregate_small_groups, aggregate_large_groups
    )


def productivity_zones(field_tiles: DataFrame, margin: float = 0.1) -> DataFrame:
    """Classify each field's pixels as having ``low``, ``average`` or ``high`` long-term productivity.

    ``field_tiles`` is the output of :func:`join_tiles_to_fields`. A pixel's ``relative_evi`` is the ratio of its value
    to the field mean, averaged over the granules in which it is valid. This normalizes for season, crop and sensor.
    A pixel is ``average`` if its ``relative_evi`` is within ``margin`` of 1.

    A tile can contain dozens of fields, so each row is pruned to the field's own values before a single shuffle by
    field. Only fields too large for one task have their means computed separately and joined back.
    """
    evi, pixel_index = F.col("evi"), F.col("spot")
    granule_keys = ["field_id", "product_id"]
    tile_keys = ["field_id", *POSITION]
    field_values = F.transform("spots", lambda index: F.get("cells", index)).alias(
        "values"
    )
    tile_values = field_tiles.select(
        *granule_keys, *POSITION, F.col("spots").cast("array<smallint>"), field_values
    )

    def with_totals(df: DataFrame) -> DataFrame:
        total = F.aggregate("valid", F.lit(0.0), lambda acc, x: acc + x)
        non_empty = with_columns_no_pushdown(
            df, valid=F.filter("values", is_valid_evi)
        ).filter(F.size("valid") > 0)
        return non_empty.withColumns({"n_valid": F.size("valid"), "total": total}).drop(
            "valid"
        )

    def compute_relative_evi(df: DataFrame) -> DataFrame:
        exploded = df.select(
            *tile_keys, "field_mean", "values", F.posexplode("spots").alias("n", "spot")
        )
        by_pixel = (
            exploded.withColumn("evi", F.get("values", F.col("n")))
            .filter(is_valid_evi(evi))
            .groupBy(*tile_keys, "spot")
        )
        return by_pixel.agg(
            F.count("*").alias("n_granules"),
            F.avg(evi / F.col("field_mean")).alias("relative_evi"),
        )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        granule_window = Window.partitionBy(*granule_keys)
        field_mean = F.sum("total").over(granule_window) / F.sum("n_valid").over(
            granule_window
        )
        return compute_relative_evi(
            with_totals(repartition_by_keys(df, "field_id")).withColumn(
                "field_mean", field_mean
            )
        )

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        def repartition_and_aggregate(
            with_means: DataFrame, partition_keys: list[str]
        ) -> DataFrame:
            return compute_relative_evi(
                repartition_by_keys(with_means, *partition_keys)
            )

        tile_totals = materialize(with_totals(df))
        means = tile_totals.groupBy(*granule_keys).agg(
            (F.sum("total") / F.sum("n_valid")).alias("field_mean")
        )
        return aggregate_with_salting(
            lookup_join(tile_totals, means, granule_keys),
            tile_keys,
            F.lit(True),
            "product_id",
            repartition_and_aggregate,
        )

    pixel_stats = aggregate_by_group_size(
        tile_values.dropna(subset=granule_keys),
        ["field_id"],
        aggregate_small_groups,
        aggregate_large_groups,
    )
    relative_evi = F.round("relative_evi", 6)
    zone = (
        F.when(relative_evi < 1 - margin, "low")
        .when(relative_evi > 1 + margin, "high")
        .otherwise("average")
    )
    coordinates = (
        pixels.pixel_y(pixel_index).alias("y"),
        pixels.pixel_x(pixel_index).alias("x"),
    )
    return pixel_stats.select(
        "field_id", *coordinates, "n_granules", "relative_evi", zone.alias("zone")
    )


def country_monthly_statistics(evi_tiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute granule and pixel counts, and the mean and standard deviation of valid values, per country and capture month.

    Tile positions away from any border need a single point-in-polygon test; only the rest are tested pixel by pixel.
    """
    bbox = BoundingBox.of()
    all_indexes = pixels.indexes(TILE_CELLS)

    def is_covered(pixel_index: Column) -> Column:
        x = pixels.x_to_longitude(pixels.pixel_x(pixel_index) + 0.5)
        y = pixels.y_to_latitude(pixels.pixel_y(pixel_index) + 0.5)
        return piece_contains_point(x, y) | planar.is_on_boundary(F.col("border"), x, y)

    candidates = with_columns_no_pushdown(
        ZoneIndex(country_outlines(countries)).near(_tile_bounds(evi_tiles)),
        border=F.filter("piece.edges", lambda edge: Edge.of(edge).box().meets(bbox)),
    )
    is_border_tile = F.size("border") > 0
    classified = with_columns_no_pushdown(
        candidates,
        is_whole=~is_border_tile & piece_contains_point(bbox.xmin, bbox.ymin),
        spots=F.when(is_border_tile, F.filter(all_indexes, is_covered)),
    )
    partial_indexes = F.when(
        ~F.bool_or("is_whole"), F.array_distinct(F.flatten(F.collect_set("spots")))
    )
    by_tile_and_country = classified.filter(
        F.col("is_whole") | (F.size("spots") > 0)
    ).groupBy(*POSITION, "iso_code")
    country_tiles = lookup_join(
        distinct_complete_tiles(evi_tiles),
        by_tile_and_country.agg(partial_indexes.alias("spots")),
        POSITION,
    ).withColumns(
        {
            "spots": F.coalesce("spots", all_indexes),
            "year_month": month_key(F.col("capture_date")),
        }
    )
    return (
        explode_covered_values(country_tiles)
        .groupBy("iso_code", "year_month")
        .agg(
            F.count_distinct("product_id").alias("n_granules"),
            F.count("*").alias("n_pixels"),
            F.count("evi").alias("n_valid"),
            F.avg("evi").alias("mean_evi"),
            F.stddev_pop("evi").alias("stddev_evi"),
        )
    )


def field_cloud_cover(masks: DataFrame, fields: BoxIndex) -> DataFrame:
    """Count the classified, cloud and shadow pixels in a stack's ``mask`` layer per field and product."""
    tiles = with_tile_bounds(masks.select(*TILE_KEY, *GEOREFERENCE, "mask"))
    lon_offsets = F.when(F.col("xmax") > 180, F.lit([0, -360])).when(
        F.col("xmin") < -180, F.lit([0, 360])
    )
    wrapped_tiles = tiles.withColumn(
        "turn", F.explode(lon_offsets.otherwise(F.lit([0])))
    ).withColumns({name: F.col(name) + F.col("turn") for name in ("xmin", "xmax")})
    y = F.col("y")
    x = F.col("x")
    pixel_class = F.col("pixel_class")
    classified = (
        _pixels_near_overlap(
            BoxIndex(wrapped_tiles)
            .join(fields)
            .select("a.*", F.col("b").alias("field"))
        )
        .withColumn("pixel_class", F.get("mask", pixels.index_in_tile(y, x)))
        .filter(pixel_class.between(CLEAR, WATER))
    )
    geolocated = with_pixel_lon_lat(classified, y + 0.5, x + 0.5)
    geolocated = with_columns_no_pushdown(
        geolocated, lon=F.col("lon") + F.col("turn"), lat=F.col("lat")
    )
    n_cloud = F.count_if(pixel_class == CLOUD)
    n_shadow = F.count_if(pixel_class == SHADOW)
    return (
        geolocated.filter(
            planar.covers_point(F.col("field.edges"), F.col("lon"), F.col("lat"))
        )
        .groupBy("field.field_id", "product_id")
        .agg(
            F.count("*").alias("n_pixels"),
            n_cloud.alias("n_cloud"),
            n_shadow.alias("n_shadow"),
            ((F.count("*") - n_cloud - n_shadow) / F.count("*")).alias("usable_share"),
        )
    )


def _pixels_near_overlap(pairs: DataFrame) -> DataFrame:
    """Explode each tile into the ``y`` and ``x`` of candidate pixels near its bounding-box intersection with ``field``."""
    tile_bbox = BoundingBox.of()
    field_bbox = BoundingBox.of(F.col("field"))
    west = F.greatest(tile_bbox.xmin, field_bbox.xmin)
    east = F.least(tile_bbox.xmax, field_bbox.xmax)
    south = F.greatest(tile_bbox.ymin, field_bbox.ymin)
    north = F.least(tile_bbox.ymax, field_bbox.ymax)
    half_diagonal = F.hypot((east - west) * F.cos(F.radians(south)), north - south) / 2
    overlaps = with_columns_no_pushdown(
        pairs, lon=(west + east) / 2, lat=(south + north) / 2, reach=half_diagonal
    )
    easting = F.col("easting")
    radius_m = F.col("reach_m")
    projected_centres = with_columns_no_pushdown(
        with_utm(overlaps, F.col("lon"), F.col("lat")),
        south_m=F.col("origin_y") - F.col("northing"),
        east_m=easting - F.col("origin_x"),
        reach_m=F.col("reach")
        * _METRES_PER_DEGREE
        * F.cosh((easting - FALSE_EASTING_M) / _EARTH_RADIUS_M),
    )

    def indexes_within_radius(centre_m: Column, tile_column: str) -> Column:
        low, high = (
            (centre_m + offset) / F.col("pixel_m") for offset in (-radius_m, radius_m)
        )
        start = F.col(tile_column) * TILE_SIZE
        return pixels.pixel_indexes_between(
            F.greatest(low, start), F.least(high, start + TILE_SIZE)
        )

    y_indexes = indexes_within_radius(F.col("south_m"), "tile_y")
    x_indexes = indexes_within_radius(F.col("east_m"), "tile_x")
    pixel_windows = with_columns_no_pushdown(
        projected_centres, lines=y_indexes, columns=x_indexes
    )
    return pixel_windows.withColumn("y", F.explode("lines")).withColumn(
        "x", F.explode("columns")
    )


def _tile_bounds(tiles: DataFrame) -> DataFrame:
    """Return each distinct tile position with the bounding box of its pixel centres."""
    west, east = (
        pixels.x_to_longitude(F.col("tile_x") * TILE_SIZE + offset)
        for offset in (0.5, TILE_SIZE - 0.5)
    )
    north, south = (
        pixels.y_to_latitude(F.col("tile_y") * TILE_SIZE + offset)
        for offset in (0.5, TILE_SIZE - 0.5)
    )
    return (
        tiles.select(*POSITION)
        .distinct()
        .withColumns(dict(zip(BBOX_COLUMNS, (west, south, east, north))))
    )
