"""Vector layer queries that repair field geometries and assign fields to countries, grid cells and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.planar import BBOX_COLUMNS
from verdance.operators.spatial import cell_cover, coverage, field_topology, shapes
from verdance.scaling.staging import materialize
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input, read_inputs, write_table


def load_geometry_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed coordinates, quarantine invalid WKT, and return each geometry's type, counts and bounding box."""
    output_dir = fresh_folder(spark, "layers")
    layers = read_inputs(spark, data_dir, "field_shapes", "countries", "grid_cells")
    parsed = materialize(shapes.parse_map_layers(*layers))
    write_table(
        parsed.filter(F.col("written").isNotNull()).drop("geom"),
        f"{output_dir}/shapes",
        ["layer"],
    )
    write_table(
        parsed.filter(F.col("kind") == "unreadable").select("layer", "feature", "geom"),
        f"{output_dir}/quarantine",
    )
    return parsed.select(
        "layer", "feature", "kind", "n_polygons", "n_rings", "n_vertices", *BBOX_COLUMNS
    )


def repair_field_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid geometries in the field layers. Rows with no geometry are also listed in a separate table."""
    output_dir = fresh_folder(spark, "repaired-fields")
    repaired = write_table(
        shapes.repair_fields(read_input(spark, data_dir, "field_shapes")),
        f"{output_dir}/fields",
    )
    write_table(
        repaired.filter(F.col("status") == "no_shape").select("field_id"),
        f"{output_dir}/without_shape",
    )
    return repaired


def build_area_of_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate active field boundaries in Europe and South America and write them with repaired geometries."""
    region = coverage.Region(continents=["EU", "SA"])
    boundaries = coverage.area_of_interest(
        _fields(spark, data_dir), read_input(spark, data_dir, "countries"), region
    )
    return write_table(boundaries, fresh_folder(spark, "area-of-interest")).drop("geom")


def field_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that each active field intersects."""
    return coverage.field_countries(
        _fields(spark, data_dir), read_input(spark, data_dir, "countries")
    )


def covering_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WRS and MGRS cells that intersect active fields or fallback points, with counts per cell."""
    field_shapes, grid_cells = read_inputs(
        spark, data_dir, "field_shapes", "grid_cells"
    )
    return coverage.covering_cells(
        shapes.live_fields(field_shapes),
        shapes.fallback_field_points(field_shapes),
        grid_cells,
    )


def small_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of cells per grid such that every active field intersects at least one (set cover)."""
    grid_cells = read_input(spark, data_dir, "grid_cells")
    return cell_cover.minimal_cell_cover(
        coverage.field_cells(_fields(spark, data_dir), grid_cells)
    )


def overlapping_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of active fields whose overlap exceeds 1% of the smaller field's area."""
    return field_topology.overlapping_fields(_fields(spark, data_dir))


def field_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active field to a contiguous block (connected component)."""
    return field_topology.field_blocks(_fields(spark, data_dir))


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.live_fields(read_input(spark, data_dir, "field_shapes"))
