"""Repair the archive after failed runs by reconciling it against the providers' listings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition.transfers import (
    ARCHIVE,
    LANDING,
    SCENE_KEY,
    with_copy_status,
    parse_scene_key,
)
from verdance.plans.transfers import source_uri_prefix
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import materialize, run_concurrently
from verdance.sources import storage
from verdance.sources.copies import FAILED, RESUME, SKIPPED, CopyLog, Retries
from verdance.sources.tables import write_table

INTACT = "intact"
REPAIRED = "repaired"
DOWNLOAD_FAILED = "download_failed"
UPLOAD_FAILED = "upload_failed"


@dataclass(frozen=True, kw_only=True)
class ArchiveRecovery:
    """Copy missing ``sources`` to the archive via the landing store. Nothing is ever deleted.

    ``sources`` comes from :func:`~verdance.operators.acquisition.transfers.source_files`, and ``objects`` lists the
    ``landing`` and ``archive`` buckets of ``store_root``. A copy is valid if its listed size matches the source or this
    job created it. Files with no valid archive copy are uploaded, and downloaded first if they have no valid landed copy.

    Every attempt is logged in ``downloads`` and ``uploads`` under ``report_dir``, so a rerun copies only files that are
    still missing, even with a stale listing. Each run adds a numbered folder under ``runs`` containing ``files`` (status
    per file), ``scenes`` (missing file count per scene), ``lacking`` (missing files with their last error), and a
    ``finished`` marker if no files are missing.
    """

    sources: DataFrame
    objects: DataFrame
    store_root: str
    report_dir: str
    mirror_dir: str | None = None
    retries: Retries = Retries()

    def run(self) -> DataFrame:
        """Copy the missing files, write the reports, and return one row per ``object_key``.

        Each row has the ``status``, the ``n_downloads`` and ``n_uploads`` attempted across all runs, any unresolved
        ``error``, and ``scene_complete``: whether all files of the scene are now archived.
        """
        copy_states = materialize(with_copy_status(self.sources, self.objects))
        missing = copy_states.filter(~F.col("is_archived"))
        is_landed = F.col("is_landed")
        downloads = self._log("downloads").copy(
            missing.filter(~is_landed), self.origin(), self.uri(LANDING), RESUME
        )
        landed = missing.filter(is_landed).union(
            downloads.filter(F.col("status") != FAILED).select(*copy_states.columns)
        )
        uploads = self._log("uploads").copy(
            landed, self.landed_copy(), self.uri(ARCHIVE), RESUME
        )
        return self._report(
            self._statuses(
                copy_states, {DOWNLOAD_FAILED: downloads, UPLOAD_FAILED: uploads}
            )
        )

    def is_finished(self) -> bool:
        """Return whether every scene was complete after the latest run."""
        return storage.exists(self._spark, f"{self._run_dir(self._n_runs())}/finished")

    def origin(self) -> Column:
        """Return the source URI for a row's download ``attempt``."""
        return F.concat(source_uri_prefix(self._spark, self.mirror_dir), "source_path")

    def landed_copy(self) -> Column:
        """Return the source URI for a row's upload ``attempt``."""
        return self.uri(LANDING)

    def uri(self, bucket: str) -> Column:
        """Return the URI of a row's file in ``bucket``."""
        return F.concat(
            F.lit(
                f"{storage.resolve_uri_prefix(self._spark, self.store_root)}{bucket}/"
            ),
            "object_key",
        )

    def _statuses(
        self, copy_states: DataFrame, last_attempts: dict[str, DataFrame]
    ) -> DataFrame:
        """Aggregate the status, attempt counts and error of each file in a single shuffle."""
        dfs = [copy_states.select("object_key", "source_path")]
        for step in ("downloads", "uploads"):
            attempts = self._log(step).attempts().filter(F.col("status") != SKIPPED)
            dfs.append(attempts.select("object_key", F.lit(step).alias("step")))
        for failure_status, outcomes in last_attempts.items():
            failed = outcomes.filter(F.col("status") == FAILED)
            dfs.append(
                failed.select(
                    "object_key", F.lit(failure_status).alias("failure"), "error"
                )
            )
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        counts = (
            F.count_if(F.col("step") == step).cast("int").alias(f"n_{step}")
            for step in ("downloads", "uploads")
        )
        status = F.coalesce(
            F.max("failure"), F.when(F.count("step") > 0, REPAIRED).otherwise(INTACT)
        ).alias("status")
        detail_columns = (F.max(name).alias(name) for name in ("source_path", "error"))
        return (
            combined.groupBy("object_key")
            .agg(status, *counts, *detail_columns)
            .filter(F.isnotnull("source_path"))
        )

    def _report(self, statuses: DataFrame) -> DataFrame:
        run_dir = self._run_dir(self._n_runs() + 1)
        is_missing = F.col("status").isin(DOWNLOAD_FAILED, UPLOAD_FAILED)
        files = write_table(statuses.withColumns(parse_scene_key()), f"{run_dir}/files")
        totals = files.groupBy(*SCENE_KEY).agg(
            F.count("*").alias("n_files"), F.count_if(is_missing).alias("n_lacking")
        )
        scenes = LookupTable(totals, SCENE_KEY, n_lacking=F.sum("n_lacking"))
        run_concurrently(
            self._spark,
            lambda: write_table(scenes.table, f"{run_dir}/scenes"),
            lambda: write_table(files.filter(is_missing), f"{run_dir}/lacking"),
        )
        if not scenes.facts["n_lacking"]:
            storage.write_note(
                self._spark, f"{run_dir}/finished", "every scene is complete"
            )
        return scenes.join(files).select(
            *statuses.columns, (F.col("n_lacking") == 0).alias("scene_complete")
        )

    @property
    def _spark(self) -> SparkSession:
        return self.sources.sparkSession

    def _log(self, step: str) -> CopyLog:
        return CopyLog(self._spark, f"{self.report_dir}/{step}", self.retries)

    def _n_runs(self) -> int:
        return max(
            map(int, storage.list_child_names(self._spark, f"{self.report_dir}/runs")),
            default=0,
        )

    def _run_dir(self, run_number: int) -> str:
        return f"{self.report_dir}/runs/{run_number:06d}"
