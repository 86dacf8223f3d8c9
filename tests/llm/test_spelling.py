"""Tests for spelling variants against a brute-force edit search. All misspellings are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.spelling import (
    _assign_blocks,
    group_variants,
    find_spelling_variants,
)
from tests.llm.samples import make_documents_df
from tests.support import make_df, collect_sorted, settings


def extract_words(text):
    return re.findall("[A-Za-z\xc0-\xff]+", (text or "").encode().lower().decode())


def brute_force(occurrences, min_length=5, min_count=3):
    raw_counts = Counter(word for word in occurrences if len(word) >= min_length)
    counts = {word: n for word, n in raw_counts.items() if n >= min_count}
    letters = {"", *"".join(counts)}
    corrections = {}
    neighbors = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + deleted :])
            for i in range(len(word) + 1)
            for deleted in (0, 1)
        ]
        edits = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        }
        neighbors[word] = [other for other in edits - {word} if other in counts]
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


def run_group_variants(spark, occurrences, **options):
    words_df = make_df(spark, "word string", [(word,) for word in occurrences])
    return collect_sorted(group_variants(words_df, **options))


@pytest.mark.parametrize("block_words", [2, 96])
def test_dense_vocabulary_with_repeated_letters_matches_brute_force(spark, block_words):
    rng = Random(1)
    spellings = {
        "".join(rng.choices("aaé😀", k=rng.randint(1, 9))) for _ in range(3000)
    }
    occurrences = [
        word for word in sorted(spellings) for _ in range(2 ** rng.randint(0, 4))
    ]
    # Use small Arrow batches so that blocks span batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        actual = run_group_variants(
            spark, occurrences, min_length=1, min_count=1, block_words=block_words
        )
    assert actual == brute_force(occurrences, 1, 1)


def test_variant_chains_ties_and_ratio_boundary(spark):
    counts = {
        "colour": 12,
        "color": 6,
        "colr": 9,
        "dolor": 3,
        "valor": 3,
        "vapor": 6,
        "valer": 6,
    }
    counts |= {"house": 5, "mouse": 3, "louse": 2}
    assert run_group_variants(spark, [*Counter(counts).elements(), None, ""]) == [
        ("color", "colour", "colour", 6, 2, 12),
        ("colour", None, "colour", 12, 1, None),
        ("dolor", "color", "colour", 3, 1, 6),
        ("house", None, "house", 5, 1, None),
        ("mouse", None, "mouse", 3, 1, None),
        ("valer", None, "valer", 6, 1, None),
        ("valor", "valer", "valer", 3, 2, 6),
        ("vapor", None, "vapor", 6, 1, None),
    ]


def test_long_common_prefix_does_not_create_oversized_blocks(spark):
    words = [
        ("international" + "".join(suffix), 1)
        for suffix in product("abcdefghijkl", repeat=4)
    ]
    members_df = _assign_blocks(make_df(spark, "word string, n long", words), 96)
    assert members_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 96
    assert members_df.count() <= 4 * len(words)


def test_block_spanning_multiple_tiles(spark):
    words = [f"word{chr(0x4E00 + n)}" for n in range(2500)]
    actual = run_group_variants(spark, [*words, words[-1]], min_count=1)
    assert actual[:-1] == [
        (word, words[-1], words[-1], 1, 2499, 2) for word in words[:-1]
    ]


def test_edge_case_documents_and_invalid_ratio(spark):
    long_word = "".join(Random(2).choices("ab", k=200_000))
    typo = long_word[:70_000] + long_word[70_001:]
    rows = [
        (None, f"{long_word} Élan×Z,{long_word}-élan×z"),
        (1, None),
        (2, ""),
        (3, f"4{typo}"),
    ] * 3
    colliding_df = make_documents_df(spark, rows).withColumns(
        {c: F.lit(0) for c in ("word", "n", "block")}
    )
    assert set(collect_sorted(find_spelling_variants(colliding_df))) == {
        (long_word, None, long_word, 6, 1, None),
        (typo, long_word, long_word, 3, 1, 6),
        ("Élan×z", None, "Élan×z", 3, 1, None),
        ("élan×z", None, "élan×z", 3, 1, None),
    }
    assert find_spelling_variants(colliding_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        find_spelling_variants(colliding_df, ratio=1)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    corpus_df = jobs.read_table(spark, str(data_dir / "sf0.01"), "documents")
    words = [
        word
        for (text,) in collect_sorted(corpus_df, "text")
        for word in extract_words(text)
    ]
    assert collect_sorted(find_spelling_variants(corpus_df)) == brute_force(words)
