"""Read and write provider scene indexes: gzip CSV files with a header, mapped to a fixed schema by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sensors import SENSORS, sensor_named
from verdance.sources.tables import SCHEMAS, file_stream_options, read_input

_DIALECT = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Use a nullValue that never occurs, so unquoted empty fields become null and quoted ones remain empty strings.
_READ_OPTIONS = dict(
    _DIALECT,
    mode="FAILFAST",
    nullValue="\0",
    timestampNTZFormat="yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSSSSS]['Z']",
)

# Disable quoting and use a delimiter that never occurs, so each line is read as a single field.
_LINE_OPTIONS = dict(_DIALECT, mode="FAILFAST", quote="", sep="\x1f", nullValue="\0")

# Gzip is not splittable, so write a large index as multiple files that can be read in parallel.
_WRITE_OPTIONS = dict(
    _DIALECT,
    compression="gzip",
    maxRecordsPerFile=1_000_000,
    timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
)


def read_index_csv(
    spark: SparkSession, sensor: str, path: str, has_listed_at: bool = True
) -> DataFrame:
    """Read a sensor's index. Header names are ignored, and any row that does not match the schema fails the job.

    Raw provider dumps lack the last column, ``listed_at``; with ``has_listed_at=False`` it is set to the file's
    modification time.

    A gzip file is decompressed by a single task, so that task only splits it into lines, which are repartitioned,
    materialized and parsed in parallel. Files with multiline quoted fields fall back to whole-file parsing.
    """
    schema = _schema(sensor) if has_listed_at else _schema(sensor)[:-1]
    line = F.col("line")
    file_mtime = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("_metadata.file_modification_time"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    file_cols = {
        "file": F.xxhash64("_metadata.file_path"),
        **({} if has_listed_at else {"listed_at": file_mtime}),
    }
    raw_df = (
        spark.read.schema("line string")
        .options(**_LINE_OPTIONS)
        .csv(path)
        .withColumns(file_cols)
    )
    has_unbalanced_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    lines_df, metrics = materialize_and_measure(
        repartition_by_keys(raw_df, line),
        knotted=F.collect_set(F.when(has_unbalanced_quotes, F.col("file"))),
    )

    is_multiline_file = F.col("file").isin(metrics["knotted"])
    fields = F.from_csv(
        line,
        schema.toDDL(),
        {name: str(value) for name, value in _READ_OPTIONS.items()},
    )
    index_df = with_columns_no_pushdown(
        lines_df.filter(~is_multiline_file), fields=fields
    ).select("fields.*", *file_cols)
    if metrics["knotted"]:
        multiline_df = (
            spark.read.schema(schema).options(**_READ_OPTIONS, multiLine=True).csv(path)
        )
        index_df = index_df.union(
            multiline_df.withColumns(file_cols).filter(is_multiline_file)
        )
    return index_df.drop("file")


def stream_index_csv(
    spark: SparkSession, sensor: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream index files from a folder, using the same parsing rules as :func:`read_index_csv`."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, multiLine=True, **file_stream_options(files_per_batch)
    )
    return reader.schema(_schema(sensor)).csv(folder)


def write_index_csv(index_df: DataFrame, path: str) -> None:
    """Write an index as CSV that round-trips through :func:`read_index_csv`."""
    index_df.write.options(**_WRITE_OPTIONS).csv(path)


def read_indexes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each sensor's Parquet index table, keyed by sensor name."""
    return {
        sensor.name: read_input(spark, data_dir, sensor.index_table)
        for sensor in SENSORS
    }


def _schema(sensor: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[sensor_named(sensor).index_table])
