"""Queries that reconcile manifests against the object store listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition import transfers, validation
from verdance.plans import validation as validation_plan
from verdance.sources.manifests import RATED, SELECTED, VALID, write_manifests
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input, overwrite_partitions


def validate_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's selected scene folders, reading from and writing to CSV manifests."""
    manifests_dir = fresh_folder(spark, "lists")
    write_manifests(_read_manifest_lines(spark, data_dir, SELECTED), manifests_dir)
    return validation_plan.validate_scenes(
        _read_store_objects(spark, data_dir), manifests_dir
    ).drop("n_files", "n_bytes")


def check_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually maintained manifests against the ``url,cloud_cover`` format, per line and per manifest."""
    return validation.validate_cloud_cover_lines(
        _read_manifest_lines(spark, data_dir, RATED)
    )


def resolve_scene_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each URL in the selected and valid manifests into its bucket, prefix, product ID and output name."""
    return validation.resolve_urls(
        _read_manifest_lines(spark, data_dir, SELECTED, VALID)
    )


def plan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which files to copy, skip or reject when resuming the download of all valid manifests."""
    return transfers.plan_transfers(
        _read_manifest_lines(spark, data_dir, VALID),
        _read_store_objects(spark, data_dir),
    )


def reconcile_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each requested scene was fully downloaded, and flag unrequested scenes in the landing store."""
    return transfers.reconcile_downloads(
        _read_manifest_lines(spark, data_dir, VALID),
        _read_store_objects(spark, data_dir),
    )


def classify_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the landing store by scene and role."""
    return transfers.classify_landed_files(_read_store_objects(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of scene, object and byte counts per run, partitioned by ``run_day``."""
    report = validation.build_run_report(
        _read_manifest_lines(spark, data_dir, SELECTED, VALID),
        _read_store_objects(spark, data_dir),
    )
    return overwrite_partitions(report, fresh_folder(spark, "run-report"), ["run_day"])


def _read_manifest_lines(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    return read_input(spark, data_dir, "manifest_lines").filter(
        F.col("stage").isin(*stages)
    )


def _read_store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "store_objects")
