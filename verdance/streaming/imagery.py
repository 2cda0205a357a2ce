"""Streaming jobs for imagery: per-tile EVI, an incrementally updated mosaic and field alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdance.functions.keys import month_key, parse_sensing_month
from verdance.grids import PIXELS_PER_DEGREE, TILE_SIZE
from verdance.operators.analysis import composites, granules, zonal
from verdance.operators.analysis.composites import POSITION
from verdance.operators.analysis.field_series import (
    MAX_DROP_DAYS,
    is_sharp_drop,
    with_previous_observation,
)
from verdance.operators.imagery import bands
from verdance.operators.imagery.bands import GEOREFERENCE, TILE_KEY
from verdance.operators.imagery.calibration import Calibration
from verdance.operators.imagery.vegetation import EVI_ROLES, evi_tiles
from verdance.operators.spatial.spatial_join import BoxIndex
from verdance.scaling.staging import materialize, materialize_and_measure
from verdance.sensors import LANDSAT
from verdance.sources.batch_folders import BatchPartitionedTable
from verdance.sources.tables import SCHEMAS
from verdance.streaming.base import StreamJob


class TileEviJob(StreamJob):
    """Consume a stream of band tiles and append each Landsat tile's masked EVI once its three bands and mask arrive.

    The streaming state holds only deduplication keys. Band tiles for incomplete positions are buffered in a table,
    and reads of it are pruned to the batch's sensing months. A completed position is never looked up again.
    """

    _FINISHED = """
        product_id string, tile_y int, tile_x int, ready_at timestamp_ntz, n_usable int, mean_evi double,
        cells array<float>, epsg int, origin_x double, origin_y double, pixel_m int"""

    def __init__(self, folder: str, scene_files: DataFrame):
        super().__init__(scene_files.sparkSession, folder)
        self._layers = bands.layers_for_roles(*EVI_ROLES, sensors=LANDSAT)
        self._calibration = Calibration(scene_files, self._layers)
        partition_spec = ("month", parse_sensing_month(F.col("product_id")))
        band_tile_key = [*TILE_KEY, "band"]
        self._waiting = BatchPartitionedTable(
            self.spark,
            f"{folder}/waiting",
            SCHEMAS["band_tiles"],
            band_tile_key,
            partition_spec,
        )
        self._finished = BatchPartitionedTable(
            self.spark, f"{folder}/tiles", self._FINISHED, TILE_KEY, partition_spec
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            bands.select_layer_tiles(stream_df, self._layers)
            .dropDuplicates([*TILE_KEY, "layer"])
            .drop("layer")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        buffered_df = self._waiting.rows_for(batch_df.select(*TILE_KEY)).withColumn(
            "is_new", F.lit(False)
        )
        is_complete = F.count("*").over(Window.partitionBy(*TILE_KEY)) == len(
            self._layers
        )
        combined_df = buffered_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        tiles_df = materialize(combined_df.withColumn("is_complete", is_complete))
        # Write completed tiles first for idempotency: a replay that sees its own buffered tiles has nothing left to write.
        self._finished.append(self._finish(tiles_df.filter("is_complete")), batch_id)
        self._waiting.append(tiles_df.filter("is_new AND NOT is_complete"), batch_id)

    def read(self) -> DataFrame:
        return self._finished.read()

    def _finish(self, complete_df: DataFrame) -> DataFrame:
        ready_times_df = complete_df.groupBy(*TILE_KEY).agg(
            F.max("arrived_at").alias("ready_at")
        )
        evi_df = evi_tiles(
            self._calibration.attach(bands.stack_tiles(complete_df, self._layers))
        )
        usable_cells = F.array_compact("cells")
        mean_evi = F.try_divide(
            F.aggregate(usable_cells, F.lit(0.0), lambda acc, x: acc + x),
            F.size(usable_cells),
        )
        summary_cols = (
            F.size(usable_cells).alias("n_usable"),
            mean_evi.alias("mean_evi"),
        )
        return evi_df.join(ready_times_df, list(TILE_KEY)).select(
            *TILE_KEY, "ready_at", *summary_cols, "cells", *GEOREFERENCE
        )


class RunningMosaicJob(StreamJob):
    """Maintain a mosaic of the latest valid capture of each pixel from a stream of EVI tiles.

    The merge is order-independent and idempotent, so the stream is stateless. The mosaic is partitioned into square
    zones of ``zone_degrees``, which must not change after the first run. Each micro-batch reads only the affected
    zones and writes only the affected tile positions.
    """

    def __init__(self, spark: SparkSession, folder: str, zone_degrees: int = 6):
        super().__init__(spark, folder)
        schema = """tile_y int, tile_x int, cells array<float>, layer array<int>,
                    sources map<int, struct<capture_date: date, product_id: string>>"""
        zone_y, zone_x = (
            F.floor(F.col(name) / (zone_degrees * PIXELS_PER_DEGREE // TILE_SIZE))
            for name in POSITION
        )
        self._mosaic = BatchPartitionedTable(
            spark,
            f"{folder}/mosaic",
            schema,
            POSITION,
            ("zone", zone_y * 1000 + zone_x),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*POSITION, "capture_date", "product_id", "cells")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(granules.distinct_complete_tiles(batch_df))
        existing_df = composites.split_mosaic_by_granule(
            self._mosaic.rows_for(new_df.select(*POSITION))
        )
        self._mosaic.append(
            composites.latest_mosaic(materialize(existing_df.unionByName(new_df))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return composites.explode_mosaic(self._mosaic.read())


class FieldAlertsJob(StreamJob):
    """Maintain a table of the days on which a field's EVI dropped sharply, from a stream of EVI tiles.

    A single table holds each field's daily aggregates and alert flag, and each tile contributes to it exactly once.
    Updated days and the observations that follow them are re-evaluated in capture order, so a late tile can raise,
    update or retract an alert. Each micro-batch reads only the months within ``MAX_DROP_DAYS`` of its capture dates.
    """

    _DAY = ("field_id", "capture_date")
    _DAYS = """
        field_id bigint, capture_date date, n bigint, total double, evi double, previous_date date,
        previous_evi double, is_alert boolean"""

    def __init__(self, folder: str, fields: BoxIndex):
        super().__init__(fields.rows.sparkSession, folder)
        self._fields = fields.standing()
        partition_spec = ("month", month_key(F.col("capture_date")))
        self._days = BatchPartitionedTable(
            self.spark, f"{folder}/days", self._DAYS, self._DAY, partition_spec
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return granules.distinct_complete_tiles(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        capture_date = F.col("capture_date")
        is_new = F.col("is_new")
        joined_df = zonal.join_tiles_to_fields(
            materialize(batch_df), self._fields, are_sound=True
        )
        values_df = zonal.explode_covered_values(joined_df).dropna(subset=["evi"])
        sums_df = values_df.groupBy(*self._DAY).agg(
            F.count("*").alias("n"), F.sum("evi").alias("total")
        )
        new_df, metrics = materialize_and_measure(
            sums_df.withColumn("is_new", F.lit(True)), days=F.collect_set(capture_date)
        )
        offsets = [timedelta(days) for days in range(-MAX_DROP_DAYS, MAX_DROP_DAYS + 1)]
        months = {
            day.year * 100 + day.month
            for day in (
                new_day + offset for new_day in metrics["days"] for offset in offsets
            )
        }
        daily_df = (
            self._days.rows_for(new_df.select("field_id"), months)
            .unionByName(new_df, allowMissingColumns=True)
            .groupBy(*self._DAY)
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.bool_or(is_new).alias("is_new"),
            )
            .withColumn("evi", F.col("total") / F.col("n"))
        )
        # A day more than MAX_DROP_DAYS later is unaffected, and its actual previous observation may be in a pruned month.
        is_within_window = F.datediff(capture_date, "previous_date") <= MAX_DROP_DAYS
        is_changed = is_new | (
            is_within_window
            & F.lag(is_new).over(Window.partitionBy("field_id").orderBy(capture_date))
        )
        flagged_df = with_previous_observation(daily_df).withColumns(
            {"is_changed": is_changed, "is_alert": is_sharp_drop()}
        )
        self._days.append(flagged_df.filter("is_changed"), batch_id)

    def read(self) -> DataFrame:
        return self._days.read().filter("is_alert").drop("n", "total", "is_alert")
