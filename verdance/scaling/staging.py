"""Helpers for checkpointing, caching, repartitioning and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from verdance.sources.storage import get_scratch_root

_AQE_SETTING = "spark.sql.adaptive.enabled"
_PLANNING_LOCK = Lock()


def materialize(df: DataFrame, *, as_dealt: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, so that it survives executor loss.

    Set ``as_dealt`` when every shuffle has a fixed partition count, as with :func:`repartition_by_keys`. The plan then
    runs as a single job without adaptive query execution (AQE). This preserves the checkpoint's partitioning and sort
    order, so downstream steps that require them need neither a shuffle nor a sort.
    """
    get_scratch_root(df.sparkSession)
    if as_dealt:
        _plan_without_aqe(df)
    return df.checkpoint()


def materialize_and_measure(
    df: DataFrame, *, as_dealt: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute small global aggregates in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return materialize(observed, as_dealt=as_dealt), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, so that small ones leave no cores idle, and return their results.

    Exceptions are raised only after all jobs have finished.
    """
    get_scratch_root(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that later filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining it, but never below the generator that yields its input.
    """
    names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline_outer(array(struct({names})))"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has fewer files than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 0 < len(df.inputFiles()) < num_cores else df


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by keys into a fixed number of partitions, for rows that are small but expensive to process.

    By default, Spark would coalesce a million file names, or a highly compressed scene, into a single task.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *keys)


def get_num_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _plan_without_aqe(df: DataFrame) -> None:
    """Force physical planning with AQE disabled. A DataFrame caches its first physical plan."""
    conf = df.sparkSession.conf
    with _PLANNING_LOCK:
        previous_value = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, "false")
        try:
            df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_AQE_SETTING, previous_value)
