"""The daily pipeline for all sensors, as a single resumable job."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.keys import product_id_from_folder
from verdance.functions.paths import join_path, last_segment
from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.acquisition.transfers import (
    ARCHIVE,
    LANDING,
    SCENE_KEY,
    summarize_archived_scenes,
    with_copy_status,
    plan_transfers,
    requested_scenes,
    parse_scene_key,
    source_files,
)
from verdance.operators.masking.class_mask import MaskSettings
from verdance.operators.spatial.coverage import Region
from verdance.plans.processing import process_landed_scenes
from verdance.plans.recovery import ArchiveRecovery
from verdance.plans.selection import MapLayers, select_for_sensors
from verdance.plans.transfers import archive_scenes, download_scenes
from verdance.plans.validation import (
    list_selected_folders,
    read_run_listing,
    validate_scenes,
)
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import materialize
from verdance.sources import storage
from verdance.sources.copies import RESUME, Retries
from verdance.sources.manifests import (
    INVALID,
    SELECTED,
    VALID,
    read_manifests,
    build_sensor_runs,
)
from verdance.sources.object_store import list_objects_in_folders
from verdance.sources.tables import read_table, overwrite_partitions

_VALIDATION_RESULTS_DDL = "sensor string, folder string, reason string"
_COPY_PLAN_DDL = "sensor string, folder string, size_bytes bigint, plan_action string"
_PROCESSED_DDL = "product_id string, granule string, n_pixels bigint, mean_evi double"
_LANDED_DDL = "sensor string, scene_folder string, is_landed boolean"
_ARCHIVED_DDL = "sensor string, scene_folder string, n_archived bigint, n_bytes bigint, n_lacking bigint"


class FilesLacking(RuntimeError):
    """Some files could not be copied. All other work is done and stored, and running the day again takes them up."""


@dataclass(frozen=True, kw_only=True)
class DailyRun:
    """The acquisition pipeline for one run day: selection, validation and a copy plan for the sensors in ``indexes``.

    Each stage reads the previous stage's output from ``output_dir`` and writes a success marker once its own output
    is complete. The run day is explicit, so a run that crosses midnight still finds its manifests.

    ``points`` extend the region for ``point_sensors`` (all sensors by default). If ``objects`` provides no listing,
    only the selected folders are listed, in the providers' stores or in ``mirror_dir``. If ``sentinel_geotiffs`` is
    set, Sentinel-2 bands may be GeoTIFF files.
    """

    indexes: Mapping[str, DataFrame]
    layers: MapLayers
    catalogue: DataFrame
    region: Region
    rules: SceneFilter
    run_day: date
    output_dir: str
    points: DataFrame | None = None
    point_sensors: Sequence[str] | None = None
    objects: DataFrame | None = None
    mirror_dir: str | None = None
    sentinel_geotiffs: bool = False

    def run(self) -> DataFrame:
        """Run the unfinished stages in order, write the ``counts`` table and return :meth:`outcomes`.

        If a stage fails to copy some files, later stages still run for the complete scenes. Neither that stage nor
        the later ones are marked as finished, and :class:`FilesLacking` is raised at the end.
        """
        first_error = None
        for stage in self.stages():
            marker_path = f"{self.output_dir}/progress/{self.run_day}/{stage.__name__}"
            if storage.exists(self._spark, marker_path):
                continue
            try:
                stage()
            except FilesLacking as error:
                first_error = first_error or error
            if first_error is None:
                storage.write_note(self._spark, marker_path, "finished")
        self._count()
        if first_error is not None:
            raise first_error
        return self.outcomes()

    def stages(self) -> list[Callable[[], None]]:
        """Return the stages in execution order."""
        return [self.select, self.validate, self.plan]

    def select(self) -> None:
        """Write the ``selected`` manifests."""
        criteria = (
            self.run_day,
            self.region,
            self.rules,
            self.points,
            self.point_sensors,
        )
        select_for_sensors(
            self.indexes, self.layers, self.catalogue, self._lists_dir, *criteria
        )

    def validate(self) -> None:
        """Write the ``valid`` and ``invalid`` manifests and the per-scene validation results."""
        if self.objects is None:
            list_selected_folders(
                self._spark,
                self._lists_dir,
                self._listing_dir,
                None,
                self.run_day,
                self.mirror_dir,
            )
        validation_results = validate_scenes(
            self._listing(), self._lists_dir, None, self.run_day, self.sentinel_geotiffs
        )
        self._store("verdicts", validation_results)

    def plan(self) -> None:
        """Write the copy plan for the ``valid`` manifests."""
        self._store("copy_plan", plan_transfers(self._valid_lines(), self._listing()))

    def outcomes(self) -> DataFrame:
        """Return the outcome of each selected scene, with file and byte counts for those that are ``ready``."""
        totals = (
            self._stored("copy_plan", _COPY_PLAN_DDL)
            .filter(F.col("plan_action") != "reject")
            .groupBy("sensor", "folder")
            .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        )
        reason = F.coalesce("reason", F.lit("ready"))
        outcome = F.when(
            reason.isin("missing_band", "repeated_band"), "bad_bands"
        ).otherwise(reason)
        return (
            self._stored("verdicts", _VALIDATION_RESULTS_DDL)
            .join(totals, ["sensor", "folder"], "left")
            .select("sensor", "folder", outcome.alias("outcome"), "n_files", "n_bytes")
            .fillna(0)
        )

    def _detailed_outcomes(self) -> DataFrame:
        return self.outcomes()

    def _milestones(self) -> dict[str, Column]:
        """Map each count reported after selection to its filter condition on the detailed outcomes."""
        outcome = F.col("outcome")
        return {
            VALID: outcome == "ready",
            INVALID: outcome != "ready",
            "planned": F.col("n_files") > 0,
        }

    def _count(self) -> None:
        stage_conditions = {SELECTED: F.isnotnull("outcome"), **self._milestones()}
        all_sensors = build_sensor_runs(self._spark, list(self.indexes), self.run_day)
        counts = (
            self._detailed_outcomes()
            .unionByName(all_sensors, allowMissingColumns=True)
            .groupBy("sensor")
            .agg(
                *(
                    F.count_if(condition).alias(stage)
                    for stage, condition in stage_conditions.items()
                )
            )
        )
        self._store(
            "counts",
            counts.unpivot("sensor", list(stage_conditions), "stage", "n_scenes"),
        )

    @property
    def _spark(self) -> SparkSession:
        return self.catalogue.sparkSession

    @property
    def _lists_dir(self) -> str:
        return f"{self.output_dir}/lists"

    @property
    def _listing_dir(self) -> str:
        return f"{self.output_dir}/listing"

    def _listing(self) -> DataFrame:
        if self.objects is not None:
            return self.objects
        return read_run_listing(self._spark, self._listing_dir, run_day=self.run_day)

    def _valid_lines(self) -> DataFrame:
        return read_manifests(self._spark, self._lists_dir, VALID, run_day=self.run_day)

    def _store(self, name: str, df: DataFrame) -> None:
        overwrite_partitions(
            df.withColumn("run_day", F.lit(self.run_day)),
            f"{self.output_dir}/{name}",
            ["run_day"],
        )

    def _stored(self, name: str, schema: str) -> DataFrame:
        df = read_table(
            self._spark, f"{self.output_dir}/{name}", f"run_day date, {schema}"
        )
        return df.filter(F.col("run_day") == self.run_day).drop("run_day")


@dataclass(frozen=True, kw_only=True)
class DailyRunWithArchive(DailyRun):
    """A :class:`DailyRun` that also downloads, processes, publishes and archives the valid scenes.

    ``store_root`` holds the ``landing`` and ``archive`` buckets. Granules are added to the catalogue in
    ``catalogue_dir``, which the next day's run should read. Nothing is ever deleted: the ``archived`` table shows
    which landing folders are safe to clean up.

    Both copy stages finish by listing the destination and reconciling it with the providers' listing. A scene that
    is still missing a file after all ``retries`` is ``held_back``: it is neither published nor archived.
    """

    store_root: str
    catalogue_dir: str
    settings: MaskSettings = MaskSettings()
    local_sun: bool = False
    retries: Retries = Retries()

    def stages(self) -> list[Callable[[], None]]:
        return [self.select, self.validate, self.download, self.process, self.archive]

    def download(self) -> None:
        """Copy the valid scenes to the landing bucket and record each file's status in the ``landed`` table."""
        dirs = (self._lists_dir, self._landing_dir, f"{self.output_dir}/downloads")
        options = dict(
            run_day=self.run_day,
            mirror_dir=self.mirror_dir,
            existing=RESUME,
            retries=self.retries,
        )
        download_scenes(self._listing(), *dirs, **options)
        copy_status = with_copy_status(
            self._sources(),
            self._list_scenes(requested_scenes(self._valid_lines()), LANDING),
        )
        self._store(
            "landed", copy_status.drop("is_archived").withColumns(parse_scene_key())
        )
        if n_missing := self._not_landed().count():
            raise FilesLacking(
                f"{n_missing} files have not landed; see the tables landed and downloads"
            )

    def process(self) -> None:
        """Publish or quarantine each fully downloaded scene."""
        outcomes = process_landed_scenes(
            self._spark,
            self._landing_dir,
            list(self.indexes),
            self.run_day,
            self.output_dir,
            self.catalogue_dir,
            scenes=self._complete_scenes(),
            settings=self.settings,
            local_sun=self.local_sun,
        )
        self._store("processed", outcomes)

    def archive(self) -> None:
        """Sync the complete scenes to the archive bucket and record its actual contents in the ``archived`` table.

        Files still missing after the sync are recovered, from the provider if the landing copy has since been lost.
        """
        scenes = materialize(self._complete_scenes())
        sources = materialize(self._sources())
        report_dir = (
            f"{self.output_dir}/archive_reports/{self.run_day}-{uuid.uuid4().hex[:8]}"
        )

        def reconcile() -> tuple[DataFrame, int]:
            objects = self._list_scenes(scenes, LANDING, ARCHIVE)
            self._store("archived", summarize_archived_scenes(sources, objects))
            incomplete = self._stored("archived", _ARCHIVED_DDL).filter(
                F.col("n_lacking") > 0
            )
            return (
                objects,
                incomplete.join(scenes, list(SCENE_KEY), "left_semi").count(),
            )

        archive_scenes(
            self._list_scenes(scenes, LANDING, ARCHIVE),
            self.store_root,
            report_dir,
            self.retries,
        )
        objects, n_incomplete = reconcile()
        if n_incomplete:
            ArchiveRecovery(
                sources=lookup_join(
                    sources.withColumns(parse_scene_key()),
                    scenes,
                    SCENE_KEY,
                    "left_semi",
                ),
                objects=objects,
                store_root=self.store_root,
                report_dir=f"{report_dir}/recovery",
                mirror_dir=self.mirror_dir,
                retries=self.retries,
            ).run()
            _, n_incomplete = reconcile()
        if n_incomplete:
            raise FilesLacking(
                f"the archive lacks files of {n_incomplete} scenes; see the table archived"
            )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each selected scene, with its granule and its archived file and byte counts."""
        return self._detailed_outcomes().drop("n_lacking")

    def _detailed_outcomes(self) -> DataFrame:
        reason = F.col("reason")
        valid_folder = F.when(F.isnull("reason"), F.col("folder"))
        outcome = (
            F.when(reason == "no_objects", reason)
            .when(reason.isNotNull(), INVALID)
            .when(F.isnotnull("granule"), "published")
            .when(F.isnotnull("n_not_landed"), "held_back")
            .otherwise("quarantined")
        )
        join_keys = {
            "product_id": product_id_from_folder(valid_folder),
            "scene_folder": last_segment(valid_folder),
        }
        scenes = self._stored("verdicts", _VALIDATION_RESULTS_DDL).withColumns(
            join_keys
        )
        processed = lookup_join(
            scenes, self._stored("processed", _PROCESSED_DDL), ["product_id"], "left"
        )
        incomplete_scenes = (
            self._not_landed()
            .groupBy(*SCENE_KEY)
            .agg(F.count("*").alias("n_not_landed"))
        )
        transfer_stats = self._stored("archived", _ARCHIVED_DDL).join(
            incomplete_scenes, list(SCENE_KEY), "full"
        )
        detail_cols = (
            "granule",
            "n_pixels",
            "mean_evi",
            "n_archived",
            "n_bytes",
            "n_lacking",
        )
        return (
            lookup_join(processed, transfer_stats, SCENE_KEY, "left")
            .select("sensor", "folder", outcome.alias("outcome"), *detail_cols)
            .fillna(0, ["n_archived", "n_bytes"])
        )

    def _milestones(self) -> dict[str, Column]:
        outcome = F.col("outcome")
        return {
            VALID: outcome.isin("held_back", "quarantined", "published"),
            INVALID: outcome.isin("no_objects", INVALID),
            "quarantined": outcome == "quarantined",
            "published": outcome == "published",
            "archived": (F.col("n_archived") > 0) & (F.col("n_lacking") == 0),
        }

    def _sources(self) -> DataFrame:
        return source_files(self._valid_lines(), self._listing())

    def _not_landed(self) -> DataFrame:
        return self._stored("landed", _LANDED_DDL).filter(~F.col("is_landed"))

    def _complete_scenes(self) -> DataFrame:
        incomplete_scenes = self._not_landed().select(*SCENE_KEY).distinct()
        return requested_scenes(self._valid_lines()).join(
            incomplete_scenes, list(SCENE_KEY), "left_anti"
        )

    def _list_scenes(self, scenes: DataFrame, *buckets: str) -> DataFrame:
        """List the objects currently in the scenes' folders in the given buckets."""
        scene_buckets = scenes.withColumn("bucket", F.explode(F.lit(list(buckets))))
        folders = scene_buckets.withColumn(
            "folder", join_path(*map(F.col, ("bucket", *SCENE_KEY)))
        )
        return list_objects_in_folders(
            folders, F.lit(storage.resolve_uri_prefix(self._spark, self.store_root))
        )

    @property
    def _landing_dir(self) -> str:
        return storage.resolve_uri_prefix(self._spark, self.store_root) + LANDING
