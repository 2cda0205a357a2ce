"""Language identification by nearest-centroid classification, with several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdance.llm.batches import map_text_to_struct, aggregate_counts
from verdance.llm.columns import encode_utf8, with_struct_fields
from verdance.llm.kernels.centroids import (
    N_FEATURES,
    spherical_kmeans,
    cosine_similarities,
    count_ngrams,
    tf_idf,
)
from verdance.scaling.lookup import get_broadcast_threshold, lookup_join
from verdance.scaling.staging import (
    materialize,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import write_table
from verdance.sources.task_files import open_file

UNDETERMINED = "und"

_CENTROID_BYTES = 4 * N_FEATURES
_CENTROID_BATCH_SIZE = 128
_TEXT_BYTES_PER_PASS = 1 << 21
_HASH_BUCKETS_PER_OCTAVE = 8


@dataclass(frozen=True)
class Centroids:
    """One centroid per column of ``vectors``, with its language and minimum cosine similarity, sorted by language."""

    vectors: np.ndarray
    languages: list[str]
    floors: np.ndarray

    @classmethod
    def from_rows(cls, table: pa.Table) -> Centroids:
        """Build centroids from rows of ``language``, ``floor`` and a sparse vector (``features``, ``weights``)."""
        table, vectors = table.sort_by("language"), np.zeros(
            (N_FEATURES, table.num_rows), np.float32
        )
        features, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "weights")
        )
        vectors[features, pc.list_parent_indices(table["features"]).to_numpy()] = (
            weights
        )
        return cls(vectors, table["language"].to_pylist(), table["floor"].to_numpy())

    def lots(self) -> Iterator[Centroids]:
        """Iterate over the centroids as a single batch, or no batches if there are none."""
        return iter([self] if self.languages else [])


@dataclass(frozen=True)
class StoredCentroids:
    """Centroids too large to hold in task memory, stored as Parquet files in the shared scratch space."""

    uris: list[str]

    def lots(self) -> Iterator[Centroids]:
        """Read the centroids in batches."""
        for uri in self.uris:
            with open_file(uri) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _CENTROID_BATCH_SIZE, use_threads=False
                ):
                    yield Centroids.from_rows(pa.table(batch))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: inverse document frequencies and the centroids of all languages."""

    idf: np.ndarray
    centroids: Centroids | StoredCentroids

    def identify(self, texts: Sequence[bytes]) -> list[tuple[str, str, float]]:
        """Return each text's predicted language, nearest language and cosine similarity to the nearest centroid."""
        vectors = {
            i: vector
            for i, text in enumerate(texts)
            if len((vector := tf_idf(text, self.idf))[0])
        }
        predictions = [(UNDETERMINED, UNDETERMINED, 0.0)] * len(texts)
        for batch_index, batch in enumerate(self.centroids.lots()):
            for i, vector in vectors.items():
                # Round so that identical centroids tie regardless of which batch they are in.
                similarities = np.minimum(
                    cosine_similarities(vector, batch.vectors), 1
                ).round(12)
                best = similarities.argmax()
                nearest = batch.languages[best]
                similarity = similarities[best]
                if not batch_index or (-similarity, nearest) < (
                    -predictions[i][2],
                    predictions[i][1],
                ):
                    predictions[i] = (
                        nearest if similarity >= batch.floors[best] else UNDETERMINED,
                        nearest,
                        similarity,
                    )
        return predictions


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    rejected_share: float = 0.01,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and text containing a letter, ignoring all other rows.

    Document frequencies are computed over all training rows. Each language is then clustered independently, using the
    ``examples_per_language`` distinct texts with the lowest hashes, or all of them if there are fewer. A language's
    similarity threshold is the ``rejected_share`` quantile of its examples' similarities to their centroids. With no
    training data, the model labels every text as undetermined.

    The number of languages is unbounded. Centroids that fit within ``spark.verdance.broadcastBytes`` are serialised
    with the tasks. Otherwise they are written to a table that tasks read in batches; the results are identical.
    """
    selected_df = docs.select(
        F.col(language_col).cast("string").alias("language"),
        F.col(text_col).alias("text"),
    )
    labelled_df = selected_df.filter(
        F.isnotnull("language") & F.col("text").rlike(r"\p{L}")
    )
    examples_df = _sample_examples(labelled_df, examples_per_language)
    idf = _inverse_document_frequencies(labelled_df)

    def vectorise(texts: list[bytes]) -> dict:
        features, weights = zip(*(tf_idf(text, idf) for text in texts))
        return {"features": features, "weights": weights}

    def cluster_language(table: pa.Table) -> pa.Table:
        table = table.sort_by("digest")
        vectors = list(zip(table["features"].to_numpy(), table["weights"].to_numpy()))
        centroids, similarities = spherical_kmeans(vectors, centroids_per_language)
        threshold = np.quantile(similarities, rejected_share, method="lower") - 1e-6
        n_centroids = centroids.shape[1]
        features = [
            np.flatnonzero(centroid).astype(np.int32) for centroid in centroids.T
        ]
        weights = [
            centroid[indices].astype(np.float32)
            for centroid, indices in zip(centroids.T, features)
        ]
        language = pa.repeat(table["language"][0], n_centroids)
        return pa.table(
            dict(
                language=language,
                floor=np.full(n_centroids, threshold),
                features=features,
                weights=weights,
            )
        )

    vectors_df = with_struct_fields(
        examples_df,
        map_text_to_struct(
            "text", "features array<int>, weights array<double>", vectorise
        ),
    )
    by_language = repartition_by_keys(
        vectors_df.drop("text").filter(F.size("features") > 0), "language"
    ).groupBy("language")
    schema = "language string, floor double, features array<int>, weights array<float>"
    centroids_df, metrics = materialize_and_measure(
        by_language.applyInArrow(cluster_language, schema), count=F.count("*")
    )
    if metrics["count"] * _CENTROID_BYTES <= get_broadcast_threshold(docs.sparkSession):
        return LanguageModel(idf, Centroids.from_rows(centroids_df.toArrow()))
    write_options = {"parquet.block.row.count.limit": str(_CENTROID_BATCH_SIZE)}
    stored_df = write_table(
        centroids_df, fresh_folder(docs.sparkSession, "centroids"), **write_options
    )
    return LanguageModel(
        idf, StoredCentroids(sorted(map(unquote, stored_df.inputFiles())))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, adding ``language``, ``nearest_language`` and cosine ``similarity`` (0 to 1) columns.

    ``language`` is the nearest language, or ``und`` if the similarity is below that language's threshold. Texts that
    are null or contain no letters get ``und`` in both columns and a similarity of 0. Ties are broken by language name.
    All rows are preserved, including duplicates, and existing columns with these names are overwritten. No shuffle
    is required.
    """

    def identify(texts: list[bytes]) -> dict:
        return dict(
            zip(
                ("language", "nearest_language", "similarity"),
                zip(*model.identify(texts)),
            )
        )

    schema = "language string, nearest_language string, similarity double"
    return with_struct_fields(
        docs, map_text_to_struct(text_col, schema, identify, _TEXT_BYTES_PER_PASS)
    )


def _sample_examples(labelled_df: DataFrame, per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    The hashes are selected first to avoid shuffling unsampled text. A log-scale histogram of the hashes gives the
    cutoff, so only slightly more than ``per_language`` rows per language need to be ranked.
    """
    keys = ["language", "digest"]
    language_window = Window.partitionBy("language")
    hashed_df = labelled_df.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    bucket = F.floor(
        F.log2(F.col("digest").cast("double") + 1) * _HASH_BUCKETS_PER_OCTAVE
    )
    digests_df = materialize(
        repartition_by_keys(hashed_df.select(*keys).distinct(), "digest")
    ).withColumn("tier", bucket)
    n_before = F.sum("count").over(language_window.orderBy("tier")) - F.col("count")
    histogram_df = (
        digests_df.groupBy("language", "tier").count().withColumn("n_before", n_before)
    )
    candidates_df = lookup_join(
        digests_df,
        histogram_df.filter(F.col("n_before") < per_language),
        ["language", "tier"],
        "left_semi",
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(language_window.orderBy("digest"))
    )
    sampled_keys_df = ranked_df.filter(F.col("rank") <= per_language).select(*keys)
    return lookup_join(hashed_df, sampled_keys_df, keys, "left_semi").dropDuplicates(
        keys
    )


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(N_FEATURES, np.int64)
        for text in batch["text"]:
            counts[count_ngrams(text.as_py())[0]] += 1
        return np.append(counts, batch.num_rows)

    counts = aggregate_counts(
        labelled_df.select(encode_utf8("text").alias("text")),
        N_FEATURES + 1,
        count_documents,
    )
    return np.log((2 + counts[-1]) / (1 + counts[:-1]))
