"""Small test corpora and helpers. All texts, URLs and vectors are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ka lo mi nu pe ra si to vu we an el ir os ut".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key copies record score size shard slot placing entry words places licenses n_words n_tokens language "
    "similarity digest host path rule verdict code row marks spans stratum chance block vector rank count Weight "
    "cuts form output n_units part mask kept page payload content original"
).split()


def prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ?!",
    "Straße İstanbul ÉCOLE Kelvin a b a\x1cb\x85c 漢字 🙂 nul\x00byte",
    "Twice the same text",
    "Twice the same text",
    "y" * 70_000,
    prose(99, 70_000),
]


def make_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame with one row per text and null ``lang`` and ``source``."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            dict(doc_id=doc_id, text=text)
            for doc_id, text in zip(ids or range(len(texts)), texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in re.findall(r"FROM (documents|benchmark|labels|pages)\b", query):
            conn.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return conn.sql(query).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
