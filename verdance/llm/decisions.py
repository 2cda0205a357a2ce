"""Join keep, drop and repeat decisions computed on a narrow projection back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import null_to_empty, unique_column_name
from verdance.scaling.lookup import lookup_join


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and a text hash, to distinguish documents with null or duplicate ids.

    Keys are never null and sort by id, with null ids last.
    """
    return F.struct(
        F.isnull(id_col).alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(null_to_empty(text_col)).alias("digest"),
    )


def apply_copy_counts(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` the number of times given in ``decisions`` (``key``, ``copies``), defaulting to once.

    Only counts other than 1 are joined. As long as those are few enough to broadcast, no text is shuffled.
    """
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    overrides = (
        decisions.filter(F.col("copies") != 1)
        .select("key", "copies")
        .toDF(key_col, copies_col)
    )
    joined = lookup_join(docs.withColumn(key_col, key), overrides, [key_col], "left")
    copies = F.coalesce(F.col(copies_col).cast("int"), F.lit(1))
    return joined.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(True), copies))
    ).drop(key_col, copies_col)
