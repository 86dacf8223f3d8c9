"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shareledger.llm.bpe import Tokenizer
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    low_quality_text,
    prose,
)
from tests.support import collect_sorted

CONFLICTING_COLUMNS = [
    "verdict",
    "score",
    "key",
    "value",
    "size",
    "ids",
    "n_tokens",
    "holder",
    "id",
]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    clean_rows = [(n, prose(rng, 100), ["a", "b", None][n % 3]) for n in range(90)]
    return [
        *clean_rows,
        clean_rows[0],
        (100, clean_rows[1][1], "a"),
        (101, apply_random_edits(rng, clean_rows[2][1], 1), "a"),
        *[(200 + n, low_quality_text(rng, n), "b") for n in range(12)],
        (300, None, None),
        (301, "", "a"),
        (None, "Too short to be kept.", "a"),
    ]


def test_pipeline_applies_all_stages(spark, rows, tmp_path):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = result_df.select(
        "doc_id", Tokenizer.load(spark).decode("ids").cast("string"), "source"
    )
    output_rows = collect_sorted(decoded_df)
    assert set(output_rows) <= set(rows[:90])
    source_counts = Counter(source for _, _, source in output_rows)
    assert (
        source_counts["a"] == 56
        and source_counts["b"] in (22, 23)
        and source_counts[None] == 11
    )
    assert {doc_id for doc_id, _, source in output_rows if source == "a"} == set(
        range(0, 90, 3)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, rows, name, stage):
    long_row = (400, prose(Random(2), 60_000), "a")
    input_df = make_documents_df(spark, [*rows, long_row]).withColumns(
        {column: F.lit(1) for column in CONFLICTING_COLUMNS}
    )
    result_df = stage(spark, input_df, "")
    assert (
        result_df.columns == input_df.columns or stage is corpus_pipeline.STAGES[-1][1]
    )
    assert {1, 2, 400} <= {row.doc_id for row in result_df.select("doc_id").collect()}
    assert stage(spark, input_df.limit(0), "").isEmpty()


def test_quality_and_near_duplicate_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(64)]
    input_df = make_documents_df(
        spark, [(n, " ".join(words[:n]), "a") for n in (48, 49, 50)]
    )
    assert collect_sorted(
        corpus_pipeline.apply_quality_rules(spark, input_df, ""), "doc_id"
    ) == [(50,)]
    # The shorter texts share 45 (exactly 75%) and 44 of the longest text's 60 shingles.
    texts = [" ".join(part) for part in (words, words[:49], words[-48:])]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, make_documents_df(spark, enumerate(texts)), ""
    )
    assert collect_sorted(deduped_df, "doc_id") == [(0,), (2,)]
