"""Group spelling variants by mapping each word to a much more frequent one at edit distance 1.

Neighbors (words one edit apart) are found by comparing dense tiles (see `edit_tiles`). Comparing
all pairs of tiles would be quadratic, so Spark first applies lossless blocking to the vocabulary.
A single edit changes only one half of a word, so neighbors share a block keyed on either the first
or the second half. Oversized blocks are split further by bisecting the range in which their words
may differ. Each pair is compared in exactly one block, and pairs are never materialized.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.functions.decimals import zero_if_null
from shareledger.llm.edit_tiles import NEAR_WORDS_SCHEMA, compare_blocks
from shareledger.llm.frames import configure_session, sanitize_text
from shareledger.operators.graphs import find_roots
from shareledger.operators.joins import join_summary, union_all
from shareledger.session import shuffle_parallelism
from shareledger.sources.scratch import materialize, materialize_with_count

# ASCII letters and the letter block of Latin-1.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"


def tokenize_letter_runs(text: Column | str) -> Column:
    """Split the full text into maximal runs of letters, lowercasing A-Z. Null yields no tokens."""
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(LETTER_RUN), 0)


def find_spelling_variants(
    docs_df: DataFrame, *, text: str = "text", **options: int
) -> DataFrame:
    """Tokenize the documents with `tokenize_letter_runs` and apply `group_variants`."""
    return group_variants(
        docs_df.select(F.explode(tokenize_letter_runs(text)).alias("word")), **options
    )


def group_variants(
    tokens_df: DataFrame,
    *,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    ratio: int = 2,
    block_words: int = 96,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per word with at least `min_length` code points and `min_count` occurrences in
    `tokens_df`. Two such words are neighbors if they differ by one inserted, deleted or substituted
    code point. Each `word` has its count `n` and neighbor count `n_near`. `form` and `form_n` are
    its most frequent neighbor and that neighbor's count, or null unless the count is at least
    `ratio` times `n`. `root` is the end of the `form` chain, or the word itself if `form` is null.

    Ties between equally frequent neighbors go to the first in code-point order. Null and empty
    words are dropped, and long words are not truncated. Duplicate rows are all counted, empty input
    produces empty output, and other columns are ignored. `block_words` bounds the work per word
    without affecting the result.
    """
    if min_length < 1 or ratio <= 1:
        raise ValueError(
            "min_length must be positive, and ratio above 1 so that forms end"
        )
    configure_session(tokens_df.sparkSession)
    vocabulary_df = materialize(
        tokens_df.select(sanitize_text(word).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    meets_ratio = F.col("nearest_n") >= ratio * F.col("n")
    variants_df = materialize(
        vocabulary_df.join(
            _find_near_words(vocabulary_df, block_words), "word", "left"
        ).select(
            "word",
            F.when(meets_ratio, F.col("nearest")).alias("form"),
            "n",
            zero_if_null("n_near").alias("n_near"),
            F.when(meets_ratio, F.col("nearest_n")).alias("form_n"),
        )
    )
    roots_df = find_roots(
        variants_df.select("word", "form").dropna().toDF("node", "parent")
    )
    return variants_df.join(roots_df, F.col("word") == F.col("node"), "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_near_words(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Return neighbor statistics for each `word` that has neighbors.

    `n_near` is the number of neighbors, `nearest` the most frequent one and `nearest_n` its count.
    """
    block_neighbors_df = (
        _assign_blocks(vocabulary_df, block_words)
        .repartition(shuffle_parallelism(vocabulary_df.sparkSession), "block")
        .sortWithinPartitions("length", "block", "low", "high", F.desc("n"), "word")
        .mapInArrow(compare_blocks, NEAR_WORDS_SCHEMA)
    )
    return block_neighbors_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct(-F.col("nearest_n"), "nearest")).nearest.alias("nearest"),
        F.max("nearest_n").alias("nearest_n"),
    )


def _assign_blocks(vocabulary_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every `block` that could contain one of its neighbors.

    Words in a block have `length` or `length` - 1 code points and match outside the range
    [`low`, `high`). A block has at most `block_words` words unless that range is a single code
    point, in which case it has at most one word per letter of the alphabet, plus one that omits it.
    """
    word_length = F.length("word")
    pending_df = vocabulary_df.select(
        "*", F.explode(F.array(word_length, word_length + 1)).alias("length")
    ).withColumns({"low": F.lit(0), "high": F.col("length")})
    needs_split = (F.col("words") > block_words) & (F.col("high") - F.col("low") > 1)
    finalized_dfs, remaining = [], True
    while remaining:
        members_df = _bisect_blocks(pending_df)
        blocks_df = (
            members_df.groupBy("block")
            .agg(
                F.count("*").alias("words"),
                F.bool_or(word_length == F.col("length")).alias("any_longer"),
            )
            .filter((F.col("words") > 1) & F.col("any_longer"))
        )
        with_counts_df, remaining = materialize_with_count(
            join_summary(members_df, blocks_df.select("block", "words"), "block"),
            needs_split,
        )
        finalized_dfs.append(with_counts_df.filter(~needs_split).drop("words"))
        pending_df = with_counts_df.filter(needs_split)
    return union_all(finalized_dfs)


def _bisect_blocks(members_df: DataFrame) -> DataFrame:
    """Bisect each row's range and emit one row per non-empty half, with its new `block` key."""
    low = F.col("low")
    high = F.col("high")
    length = F.col("length")
    middle = low + F.shiftright(high - low, 1)
    halves = F.array(
        F.struct(low, middle.alias("high")), F.struct(middle.alias("low"), high)
    )
    # A hash collision between blocks only causes unnecessary comparisons.
    block_key = F.xxhash64(
        length, low, high, F.left("word", low), F.right("word", length - high)
    )
    split_df = members_df.select("word", "n", "length", F.inline(halves)).filter(
        low < high
    )
    return split_df.withColumn("block", block_key)
