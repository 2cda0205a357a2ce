"""Join the scene folders listed in manifests to an object store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.functions.paths import (
    url_to_folder,
    join_path,
    leading_segments,
    relative_to,
    segment_count,
)
from verdance.functions.text import trim_whitespace
from verdance.scaling.lookup import LookupTable


def listed_folders(lines: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate manifest lines by ``keys`` and normalised ``folder``, keeping one original URL as ``url``."""
    line = F.col("line_text")
    folders = lines.groupBy(*keys, url_to_folder(line).alias("folder")).agg(
        F.max(trim_whitespace(line)).alias("url")
    )
    return folders.filter(F.col("folder").isNotNull())


def join_folder_objects(
    folders: DataFrame, objects: DataFrame, assume_unique: bool = False
) -> DataFrame:
    """Join each distinct row of ``folders`` to every object under its ``folder``.

    Adds ``path``, ``relative_path``, ``size_bytes`` and ``modified_at``. The prefix match is an equi-join: each path
    is truncated to the few depths at which folders occur, so a sibling that only shares a name prefix never matches.
    Duplicate object listings are dropped, except for streaming input, where that would require unbounded state.
    Set ``assume_unique`` if the listing has no duplicates, to skip the deduplication shuffle.
    """
    folder_lookup = LookupTable(
        folders, ["folder"], depths=F.collect_set(segment_count(F.col("folder")))
    )
    path, folder = F.col("path"), F.col("folder")
    full_path = join_path(F.col("bucket_name"), F.col("object_key")).alias("path")
    files = objects.select(full_path, "size_bytes", "modified_at")
    ancestors = (
        files.withColumn(
            "depth",
            F.explode(F.lit(sorted(folder_lookup.facts["depths"])).cast("array<int>")),
        )
        .withColumn("folder", leading_segments(path, F.col("depth")))
        .filter(folder != path)
        .drop("depth")
    )
    joined = folder_lookup.join(ancestors)
    deduplicated = joined if assume_unique or joined.isStreaming else joined.distinct()
    return deduplicated.withColumn("relative_path", relative_to(path, folder))
