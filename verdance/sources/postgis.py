"""Read vector layers from a PostGIS database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_layer(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Mapping[str, str],
    geometry_column: str = "geom",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a layer over JDBC, with its geometry as WKT in ``geom``.

    ``columns`` maps each additional column to its SQL expression, such as ``{"field_id": "id", "layer": "'sites'"}``.
    ``options`` are Spark JDBC options; set ``partitionColumn`` and its bounds to read a large layer in parallel.
    """
    return spark.read.options(**(options or {})).jdbc(
        url, build_layer_query(table, columns, geometry_column)
    )


def build_layer_query(
    table: str, columns: Mapping[str, str], geometry_column: str = "geom"
) -> str:
    """Build a subquery that selects the columns and converts the geometry to 2D WKT in the database."""
    select_exprs = {**columns, "geom": f"ST_AsText(ST_Force2D({geometry_column}))"}
    return f"(SELECT {', '.join(f'{expr} AS {name}' for name, expr in select_exprs.items())} FROM {table}) AS layer"
