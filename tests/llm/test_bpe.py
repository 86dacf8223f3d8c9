"""Test that byte-level BPE matches tiktoken and that decoding exactly inverts encoding."""

import hashlib
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    Tokenizer,
    parse_ranks,
)
from shareledger.llm.rank_queue import PairMerger, RankQueue
from tests.llm.samples import make_documents_df, physical_plan, prose
from tests.support import make_df, collect_rows, collect_sorted


@pytest.fixture(scope="module")
def library():
    ranks = parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_text()
    )
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@given(st.lists(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9)))))
def test_rank_queue_pops_in_heap_order(batches):
    queue, heap = RankQueue(300_000), []
    for entries in batches:
        queue.push(*np.array(entries, int).reshape(-1, 2).T)
        heap = sorted(heap + entries)
        if heap:
            rank, positions = queue.pop()
            assert [(rank, n) for n in sorted(positions)] == [
                e for e in heap if e[0] == heap[0][0]
            ]
            heap = heap[len(positions) :]
        assert bool(queue) == bool(heap)


def reference_bpe_encode(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_merges_match_reference_for_random_ranks():
    rng = Random(0)
    tokens = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    for _ in range(150):
        sampled_tokens = rng.sample(tokens, rng.randrange(len(tokens)))
        ranks = {
            token: rank for rank, token in enumerate([b"a", b"b", *sampled_tokens])
        }
        pieces = [bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(12)]
        merged = PairMerger(ranks).merge(pieces).to_arrow().to_pylist()
        assert merged == [reference_bpe_encode(piece, ranks) for piece in pieces]


def test_encodes_and_decodes_edge_cases_and_long_pre_tokens(spark, tokenizer, library):
    rng = Random(1)
    alphabet = "ab é'sLL\n\t  09٣漢😀\u0301\xa0\x00\x1c\x85\u2028.<|>"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's  we'll\n\n x ",
        "a" * 100_001,
        " " * 5000 + "x",
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=200_000)),
        prose(rng, 50_000),
        "",
        None,
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    collision_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", F.lit("taken")
    )
    encoded_df = collision_df.select("doc_id", tokenizer.encode("text").alias("ids"))
    assert collect_rows(
        encoded_df.select("*", tokenizer.decode("ids")).orderBy("doc_id")
    ) == [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_handles_invalid_token_ids_and_empty_input(spark, tokenizer):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([0, None],), ([-1],), ([10**6],), ([0],)]
    )
    assert (
        collect_sorted(ids_df.select(tokenizer.decode("ids")))
        == [(b"!",)] + [(None,)] * 4
    )
    assert make_documents_df(spark, []).select(tokenizer.encode("text")).isEmpty()


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})


def test_token_round_trip_job_on_sample_corpus(spark, data_dir, library):
    corpus_dir = str(data_dir / "sf0.001")
    expected = []
    for doc_id, text in collect_sorted(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode_ordinary(text)
        hash_inputs = (",".join(map(str, ids)), text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
    result_df = jobs.token_round_trip(spark, corpus_dir)
    plan = physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("encode_batch") == 1
    assert collect_sorted(result_df) == expected
