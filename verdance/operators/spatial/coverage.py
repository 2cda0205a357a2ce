"""Spatial joins of fields to countries and satellite grid cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.wkt import to_multipolygon_wkt
from verdance.operators.spatial.shapes import SHAPE_COLUMNS, with_cell_ids
from verdance.operators.spatial.spatial_join import ZoneIndex
from verdance.scaling.staging import materialize

CELL_KEY = ("grid_system", "cell_id")


@dataclass(frozen=True)
class Region:
    """A geographic region defined by either continents or country codes. A plain string is treated as one code."""

    continents: Sequence[str] | str = ()
    countries: Sequence[str] | str = ()

    def __post_init__(self) -> None:
        if bool(self.continents) == bool(self.countries):
            raise ValueError(
                "name either continents or countries, not both and not neither"
            )

    def outlines(self, countries: DataFrame) -> DataFrame:
        """Return the ``geom`` of each row of ``countries`` that belongs to the region."""
        column, codes = (
            ("continent", self.continents)
            if self.continents
            else ("iso_code", self.countries)
        )
        codes = [codes] if isinstance(codes, str) else list(codes)
        return countries.filter(F.col(column).isin(codes)).select("geom")


def country_outlines(countries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``iso_code``, any extra columns and ``geom`` for the countries with a non-null code."""
    return countries.filter(F.col("iso_code").isNotNull()).select(
        "iso_code", *extra_columns, "geom"
    )


def cell_outlines(grid_cells: DataFrame) -> DataFrame:
    """Return the grid rows with a non-null ``cell_id``."""
    return with_cell_ids(grid_cells).filter(F.col("cell_id").isNotNull())


def field_cells(fields: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Return each ``field_id`` with the sorted ``cells`` it intersects, omitting fields that intersect none.

    Fields that intersect exactly the same cells form a *patch*. The number of patches depends on how the grids
    overlap, not on the number of fields, so per-patch work doesn't grow with the field count.
    """
    pairs = ZoneIndex(cell_outlines(grid_cells)).met_by(
        fields.select("field_id", *SHAPE_COLUMNS)
    )
    return pairs.groupBy("field_id").agg(
        F.sort_array(F.collect_set(F.struct(*CELL_KEY))).alias("cells")
    )


def area_of_interest(
    fields: DataFrame, countries: DataFrame, region: Region
) -> DataFrame:
    """Return the distinct, unclipped field geometries that intersect a region, keyed by their minimum ``field_id``."""
    outlines = fields.groupBy(
        "kind", "written", "polygons", "area", *SHAPE_COLUMNS
    ).agg(
        F.min("field_id").alias("aoi_id"),
        F.count("*").alias("n_fields"),
        F.size(F.collect_set("layer")).alias("n_layers"),
    )
    in_region = ZoneIndex(region.outlines(countries)).met_by(outlines)
    deduplicated = in_region.select(
        "aoi_id", "n_fields", "n_layers", "area", "polygons"
    ).distinct()
    return deduplicated.withColumn("geom", to_multipolygon_wkt(F.col("polygons"))).drop(
        "polygons"
    )


def field_countries(fields: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per field and intersecting country. Unmatched fields get the code ``none``."""
    fields = materialize(fields.select("field_id", *SHAPE_COLUMNS))
    matched = (
        ZoneIndex(country_outlines(countries, "continent"))
        .met_by(fields)
        .drop(*SHAPE_COLUMNS)
    )
    pairs = (
        matched.unionByName(fields.select("field_id"), allowMissingColumns=True)
        .repartition("field_id")
        .groupBy("field_id", "iso_code")
        .agg(F.min("continent").alias("continent"))
        .withColumn(
            "n_countries",
            F.count("iso_code").over(Window.partitionBy("field_id")).cast("int"),
        )
    )
    return pairs.filter(
        F.col("iso_code").isNotNull() | (F.col("n_countries") == 0)
    ).fillna({"iso_code": "none"})


def covering_cells(
    fields: DataFrame, points: DataFrame, grid_cells: DataFrame
) -> DataFrame:
    """Count the fields and points that intersect each cell, and the fields that intersect no other cell of its grid."""
    shapes = fields.select(
        "field_id", F.lit(True).alias("is_field"), *SHAPE_COLUMNS
    ).union(points.select("field_id", F.lit(False), *SHAPE_COLUMNS))
    pairs = (
        ZoneIndex(cell_outlines(grid_cells))
        .met_by(shapes)
        .select("field_id", "is_field", *CELL_KEY)
    )
    n_cells = F.count("*").over(Window.partitionBy("field_id", "grid_system"))
    is_field = F.col("is_field")
    return (
        pairs.repartition("field_id")
        .distinct()
        .withColumn("n_cells", n_cells)
        .groupBy(*CELL_KEY)
        .agg(
            F.count_if(is_field).alias("n_fields"),
            F.count_if(~is_field).alias("n_points"),
            F.count_if(is_field & (F.col("n_cells") == 1)).alias("n_sole_fields"),
        )
    )


def wanted_cells(
    fields: DataFrame,
    region: DataFrame,
    grid_cells: DataFrame,
    points: DataFrame | None = None,
    zones_dir: str | None = None,
) -> DataFrame:
    """Return the cells that intersect either a field overlapping the region or one of the optional points.

    ``by_field`` is false for cells matched only by points. ``zones_dir`` caches the parsed region and grid.
    """
    area_index, cell_index = _build_area_and_cell_zones(region, grid_cells, zones_dir)
    shapes = area_index.met_by(fields.select(*SHAPE_COLUMNS)).withColumn(
        "by_field", F.lit(True)
    )
    if points is not None:
        shapes = shapes.union(points.select(*SHAPE_COLUMNS, F.lit(False)))
    return (
        cell_index.met_by(shapes)
        .groupBy(*CELL_KEY)
        .agg(F.bool_or("by_field").alias("by_field"))
    )


def cells_by_country(
    fields: DataFrame, countries: DataFrame, grid_cells: DataFrame
) -> DataFrame:
    """Return the distinct (country, cell) pairs that intersect a common field."""
    area_index, cell_index = _build_area_and_cell_zones(
        country_outlines(countries), grid_cells
    )
    return (
        cell_index.met_by(area_index.met_by(fields.select(*SHAPE_COLUMNS)))
        .select("iso_code", *CELL_KEY)
        .distinct()
    )


def _build_area_and_cell_zones(
    areas: DataFrame, grid_cells: DataFrame, zones_dir: str | None = None
) -> tuple[ZoneIndex, ZoneIndex]:
    """Build the area and cell indexes, parsing and subdividing both layers in a single pass."""
    zones = ZoneIndex(
        areas.unionByName(cell_outlines(grid_cells), allowMissingColumns=True),
        store_dir=zones_dir,
    )
    is_cell = F.col("cell_id").isNotNull()
    return zones.part(~is_cell, *areas.drop("geom").columns), zones.part(
        is_cell, *CELL_KEY
    )
