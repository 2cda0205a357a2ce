"""End-to-end pipeline tests: each stage consumes the previous stage's output, and injected bad documents are dropped."""

from __future__ import annotations

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import CONFLICTING_COLUMNS, read_pandas_table

COPY, NEAR_COPY, LEAK, JUNK, BLANK, SPACES, LONG = range(10**6, 10**6 + 7)


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, pd.DataFrame]:
    """Load the test tables and add extra columns, duplicate rows and synthetic documents that must be dropped."""
    docs, labels, benchmark = (
        read_pandas_table(data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    good_texts = (
        docs.merge(labels).query("quality == 1").sort_values("n_chars").text.tolist()
    )
    texts = [
        good_texts[-1],
        good_texts[-2].replace(" ", "  ", 3),
        f"{good_texts[100]}\n{benchmark.text[0]}",
        "BUY!! NOW!! " * 90,
        None,
    ]
    texts += [" \n\t", "\n".join([*good_texts[-150:], benchmark.text[1]])]
    injected_docs = pd.DataFrame(
        {"doc_id": [COPY, NEAR_COPY, LEAK, JUNK, BLANK, SPACES, LONG], "text": texts}
    )
    docs = pd.concat([docs, docs[:3], injected_docs], ignore_index=True).assign(
        **dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    )
    return dict(documents=docs, labels=labels, benchmark=benchmark)


def run_stages(spark, work_dir, tables: dict[str, pd.DataFrame]) -> list[pd.DataFrame]:
    """Run the pipeline on the given tables and return the output of each stage."""
    for name, df in tables.items():
        df.to_parquet(work_dir / f"{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "fresh_folder", lambda *_: str(work_dir))
        final_df = corpus_pipeline.run(spark, str(work_dir)).toPandas()
    return [
        *(pd.read_parquet(work_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]),
        final_df,
    ]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, tables) -> list[pd.DataFrame]:
    return run_stages(spark, tmp_path_factory.mktemp("corpus"), tables)


def test_intermediate_stages_preserve_columns_and_row_values(tables, stages):
    for input_df, output_df in zip([tables["documents"], *stages], stages[:-1]):
        assert list(output_df.columns) == list(input_df.columns)
        assert set(zip(output_df.doc_id, output_df.text, output_df.key)) <= set(
            zip(input_df.doc_id, input_df.text, input_df.key)
        )


def test_quality_filter_drops_junk_and_keeps_clean_documents(tables, stages):
    labels = tables["labels"]
    retention_rate = labels.doc_id.isin(stages[0].doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.1
    assert {doc_id for doc_id in stages[0].doc_id if doc_id >= COPY} == {
        COPY,
        NEAR_COPY,
        LEAK,
        LONG,
    }


def test_deduplication_keeps_one_document_per_group(stages):
    groups = plain.hamming_clusters(
        dict(zip(stages[0].doc_id, map(plain.simhash, stages[0].text))), 2
    )
    assert sorted(stages[1].doc_id) == sorted(map(min, groups)) and not {
        COPY,
        NEAR_COPY,
    } & set(stages[1].doc_id)


def test_decontamination_drops_exactly_the_contaminated_documents(tables, stages):
    benchmark_items = list(zip(tables["benchmark"].item_id, tables["benchmark"].text))
    clean_ids = [
        doc_id
        for doc_id, text in zip(stages[1].doc_id, stages[1].text)
        if not plain.find_overlap(text, benchmark_items)[0]
    ]
    assert sorted(stages[2].doc_id) == sorted(clean_ids) and {LEAK, LONG} <= set(
        stages[1].doc_id
    ) - set(clean_ids)


def test_mixing_resamples_documents_and_preserves_total_size(stages):
    words_before, words_after = (
        sum(len(plain.split_on_whitespace(text)) for text in df.text)
        for df in stages[2:4]
    )
    copies = stages[3].doc_id.value_counts()
    assert (
        words_after == pytest.approx(words_before, rel=0.02)
        and copies.max() == 3
        and len(copies) < len(stages[2])
    )


def test_sharding_assigns_each_row_a_unique_slot(stages):
    sharded_df = stages[4]
    assert sorted(sharded_df.doc_id) == sorted(stages[3].doc_id) and set(
        sharded_df.shard
    ) == set(range(40))
    assert (
        not sharded_df.duplicated(["shard", "slot"]).any()
        and sharded_df.groupby("doc_id").shard.nunique().max() == 1
    )


def test_empty_corpus_returns_no_rows_at_every_stage(spark, tmp_path, data_dir, tables):
    spark.read.parquet(f"{data_dir}/documents.parquet").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    other_tables = {name: df for name, df in tables.items() if name != "documents"}
    assert [len(df) for df in run_stages(spark, tmp_path, other_tables)] == [0] * 5
