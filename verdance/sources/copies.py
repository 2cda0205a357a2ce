"""Bulk file copies on the executors, with retries driven by a persisted status log per file and attempt."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from verdance.scaling.balance import repartition_by_size
from verdance.scaling.staging import materialize
from verdance.sources import storage
from verdance.sources.tables import read_table, write_table
from verdance.sources.task_files import create_file, file_size, open_file

COPIED = "copied"
SKIPPED = "skipped"
FAILED = "failed"

REPLACE = "replace"
KEEP = "keep"
RESUME = "resume"
"""Modes for handling an existing target: overwrite it, skip it, or skip it only if it is a valid copy."""

ATTEMPTS_DDL = """
    object_key string, size_bytes bigint, turn int, attempt int, status string, n_bytes bigint, sha256 string,
    error string"""

_CHUNK_BYTES = 8 * 1024 * 1024
_COPY_RESULT_TYPE = pa.struct(
    dict(status=pa.string(), n_bytes=pa.int64(), sha256=pa.string(), error=pa.string())
)


@dataclass(frozen=True)
class Retries:
    """The maximum attempts per file in one run, and the initial backoff delay, which doubles after each retry."""

    attempts: int = 3
    pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a file must be tried at least once, and a pause cannot be negative"
            )


class CopyLog:
    """Copies files and logs the outcome of each attempt under ``folder``.

    Each pass over the files is written to its own ``turn`` partition. Its failed rows are the input to the next
    pass, so one bad file neither blocks nor delays the others. Only one run may use a log at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, retries: Retries = Retries()):
        self._spark = spark
        self._folder = folder
        self._retries = retries

    def attempts(self) -> DataFrame:
        """Return the logged attempts of all runs, with the schema :data:`ATTEMPTS_DDL`."""
        return read_table(self._spark, self._folder, ATTEMPTS_DDL)

    def copy(
        self, files: DataFrame, source: Column, target: Column, existing: str = REPLACE
    ) -> DataFrame:
        """Eagerly copy each row's ``source`` URI to its ``target`` URI, and return the rows with their last attempt.

        ``files`` has a unique ``object_key`` per target and a ``size_bytes`` column used to balance the tasks.
        ``source`` may reference the 1-based ``attempt`` column to fail over to another mirror. The ``status`` is
        ``copied`` with the verified ``n_bytes`` and ``sha256``, ``failed`` with the ``error``, or ``skipped``.

        A copy is renamed to its target only after read-back verification, so a failure leaves the target unchanged.
        :data:`RESUME` skips targets that are logged as copied and still have the logged size, and does not rewrite
        targets that are identical to their source.
        """
        if existing not in (REPLACE, KEEP, RESUME):
            raise ValueError(f"existing must be {REPLACE}, {KEEP} or {RESUME}")

        def copy_batch(
            sources: pa.Array, targets: pa.Array, logged_sizes: pa.Array
        ) -> pa.Array:
            columns = (
                column.to_pylist() for column in (sources, targets, logged_sizes)
            )
            return pa.array(
                map(partial(_copy_file, existing), *columns), _COPY_RESULT_TYPE
            )

        copy_udf = F.arrow_udf(
            copy_batch, from_arrow_type(_COPY_RESULT_TYPE)
        ).asNondeterministic()
        last_turn, results = self._last_turn(), None
        pending = materialize(
            self._with_logged_size(
                files, is_trusted=existing == RESUME and last_turn > 0
            )
        )
        for attempt in range(1, self._retries.attempts + 1):
            if attempt > 1:
                time.sleep(self._retries.pause_seconds * 2 ** (attempt - 2))
            balanced = repartition_by_size(
                pending, F.col("object_key"), F.col("size_bytes")
            )
            attempt_df = balanced.withColumn("attempt", F.lit(attempt)).withColumn(
                "end", copy_udf(source, target, "logged_bytes")
            )
            logged, n_failed = self._record(
                attempt_df.select(*pending.columns, "attempt", "end.*"),
                last_turn + attempt,
            )
            results = (
                logged
                if results is None
                else results.where(F.col("status") != FAILED).union(logged)
            )
            if not n_failed:
                break
            pending = logged.where(F.col("status") == FAILED).select(*pending.columns)
        return results.drop("logged_bytes")

    def _last_turn(self) -> int:
        names = storage.list_child_names(self._spark, self._folder)
        return max(
            (
                int(name.removeprefix("turn="))
                for name in names
                if name.startswith("turn=")
            ),
            default=0,
        )

    def _with_logged_size(self, files: DataFrame, is_trusted: bool) -> DataFrame:
        """Add ``logged_bytes``: the size of a file's latest successful copy, if its listed source size is unchanged."""
        if not is_trusted:
            return files.withColumn("logged_bytes", F.lit(None).cast("long"))
        copies = self.attempts().where(F.col("status") == COPIED).groupBy("object_key")
        latest = (
            F.max_by("size_bytes", "turn").alias("size_bytes"),
            F.max_by("n_bytes", "turn").alias("logged_bytes"),
        )
        logged = copies.agg(*latest).hint("merge")
        return files.join(logged, ["object_key", "size_bytes"], "left").select(
            *files.columns, "logged_bytes"
        )

    def _record(self, attempt_df: DataFrame, turn: int) -> tuple[DataFrame, int]:
        """Write one pass to the log, which triggers the copies, and return its rows and failure count."""
        observation = Observation()
        observed = attempt_df.observe(
            observation, F.count_if(F.col("status") == FAILED).alias("n")
        )
        return (
            write_table(observed, f"{self._folder}/turn={turn}"),
            observation.get["n"],
        )


def _copy_file(
    existing: str, source: str, target: str, logged_bytes: int | None
) -> tuple:
    try:
        target_size = None if existing == REPLACE else file_size(target)
        if target_size is not None:
            if existing == KEEP or target_size == logged_bytes:
                return SKIPPED, None, None, None
            if target_size == file_size(source) and (
                digest := _digest(open_file(target))
            ) == _digest(open_file(source)):
                return COPIED, target_size, digest, None
        return COPIED, *_write_copy(source, target), None
    except (OSError, pa.ArrowException) as error:
        return FAILED, None, None, str(error)


def _write_copy(source: str, target: str) -> tuple[int, str]:
    source_hash, n_bytes = hashlib.sha256(), 0

    def verify_copy(written_file: pa.NativeFile) -> None:
        if n_bytes != reader.size() or _digest(written_file) != source_hash.hexdigest():
            raise OSError(f"the copy of {source} differs from it")

    with open_file(source) as reader, create_file(target, verify_copy) as writer:
        for chunk in _read_chunks(reader):
            n_bytes += writer.write(chunk)
            source_hash.update(chunk)
    return n_bytes, source_hash.hexdigest()


def _digest(file: pa.NativeFile) -> str:
    digest = hashlib.sha256()
    with file:
        for chunk in _read_chunks(file):
            digest.update(chunk)
    return digest.hexdigest()


def _read_chunks(reader: pa.NativeFile) -> Iterator[bytes]:
    size = reader.size()
    for start in range(0, size, _CHUNK_BYTES):
        yield reader.read(min(_CHUNK_BYTES, size - start))
