"""Manifests passed between stages: headerless single-column CSV, partitioned by stage, sensor and run day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.sensors import get_sensors
from verdance.sources.tables import SCHEMAS, rebalance_by

SELECTED = "selected"
VALID = "valid"
INVALID = "invalid"
RATED = "rated"

_MANIFEST_KEY = ("stage", "sensor", "run_day")
_DIALECT = dict(
    header=False,
    escape='"',
    lineSep="\n",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def read_manifests(
    spark: SparkSession,
    root: str,
    stage: str,
    sensor: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Read a stage's manifest lines, optionally filtered by sensor and run day."""
    partition_filter = (F.col("stage") == stage) & F.col("sensor").isin(
        [spec.name for spec in get_sensors(sensor)]
    )
    if run_day is not None:
        partition_filter &= F.col("run_day") == run_day
    lines_df = (
        spark.read.schema(SCHEMAS["manifest_lines"])
        .options(**_DIALECT, multiLine=True)
        .csv(root)
    )
    return lines_df.filter(partition_filter).select(
        "run_day", "sensor", "stage", "line_text"
    )


def write_manifests(
    lines_df: DataFrame, root: str, even_if_empty: DataFrame | None = None
) -> None:
    """Overwrite the manifest partitions present in ``lines_df``, leaving all other partitions unchanged.

    Partitions listed in ``even_if_empty`` are also overwritten, so a run with no results leaves no stale manifest.
    """
    output_df = lines_df.select(*_MANIFEST_KEY, "line_text")
    if even_if_empty is not None:
        output_df = output_df.unionByName(
            even_if_empty.select(*_MANIFEST_KEY), allowMissingColumns=True
        )
    writer = (
        rebalance_by(output_df, _MANIFEST_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.options(**_DIALECT).partitionBy(*_MANIFEST_KEY).csv(root)


def build_sensor_runs(
    spark: SparkSession, sensors: Sequence[str], run_day: date
) -> DataFrame:
    """Return one row per sensor, with ``sensor`` and ``run_day`` columns."""
    return spark.range(1).select(
        F.explode(F.lit(list(sensors))).alias("sensor"), F.lit(run_day).alias("run_day")
    )
