"""Test both near-duplicate clustering jobs against brute-force SQL over unhashed shingles."""

from random import Random

import pytest

from shareledger.llm import jobs, jobs_sql
from tests.llm.samples import make_documents_df, apply_random_edits, prose, sql_rows
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def corpus_dir(spark, data_dir, tmp_path_factory):
    """Write sample documents, edge cases, and a near-duplicate chain with dissimilar endpoints."""
    rng = Random(3)
    out_dir = tmp_path_factory.mktemp("copies")
    chain = [prose(rng, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    edge_cases = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO",
        "Ä b",
        "ä b",
        "a\xa0b",
        "a " * 900,
    ]
    sample_rows = collect_sorted(
        jobs.read_table(spark, str(data_dir / "sf0.01"), "documents"), "doc_id", "text"
    )
    rows = sample_rows + [(-n, text) for n, text in enumerate(chain + edge_cases, 1)]
    make_documents_df(spark, rows).write.parquet(str(out_dir / "documents.parquet"))
    return str(out_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.close_copies, jobs_sql.CLOSE_COPIES),
    ],
    ids=["near_duplicates", "close_copies"],
)
def test_clusters_match_reference_sql(spark, corpus_dir, job, statement):
    expected = sql_rows(statement, corpus_dir, "documents")
    assert [row[2] for row in expected if -31 <= row[0] < 0] == [-31] * 31
    assert collect_sorted(job(spark, corpus_dir)) == expected
