"""Set-similarity join using MinHash LSH (Broder, 1997), with exact verification of candidates."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.operators.joins import join_summary
from shareledger.operators.ordered import store_and_run, total
from shareledger.sources.scratch import materialize

# Target per-band collision probability for a pair exactly at the threshold. Sets the band length.
_BAND_AGREEMENT = 1 / 16
# Sets are compared in chunks of about this many members, so a huge set is never a single row.
_MEMBERS_PER_CHUNK = 1024
# Buckets up to this size yield all pairs. In larger ones, a pair must also share a rare member.
_LARGE_BUCKET_THRESHOLD = 8


def find_similar_sets(
    members: DataFrame,
    min_percent: int,
    min_size: int = 1,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least `min_percent` percent.

    `members` has one row per `set_id` and `member`; sets below `min_size` are excluded. Returns
    `set_a` (the lower id), `set_b`, their `common` member count and their Jaccard `similarity`.

    A pair exactly at the threshold is missed with probability `false_negative_rate`. More similar
    pairs are missed far less often, and identical sets are always found. Output is deterministic.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    members_with_size = materialize(
        join_summary(members, sizes.filter(F.col("size") >= min_size), "set_id")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("common")
    return (
        _count_common_members(
            find_candidate_pairs(members_with_size, min_percent, false_negative_rate),
            members_with_size,
        )
        .filter(F.col("common") * 100 >= union_size * min_percent)
        .select(
            "set_a",
            "set_b",
            "common",
            (F.col("common") / union_size).alias("similarity"),
        )
    )


def find_candidate_pairs(
    members_with_size: DataFrame, min_percent: int, false_negative_rate: float
) -> DataFrame:
    """Find pairs of sets of comparable `size` whose MinHash values all match in at least one band.

    Sharing a member is not enough, so high-frequency members generate few candidates. When such
    members determine a whole band, the resulting bucket is handled by `_find_large_bucket_pairs`.
    """
    threshold = min(min_percent, 90) / 100
    band_length = max(1, round(math.log(_BAND_AGREEMENT, threshold)))
    num_bands = math.ceil(math.log(false_negative_rate, 1 - threshold**band_length))
    minhashes = [
        F.min(F.xxhash64("member", "band", F.lit(hash_index)))
        for hash_index in range(band_length)
    ]
    signatures = materialize(
        members_with_size.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
        )
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("signature"))
        .drop("band")
        .withColumn("agreeing", F.count("*").over(Window.partitionBy("signature")))
        .filter(F.col("agreeing") > 1)
    )
    is_large = F.col("agreeing") > _LARGE_BUCKET_THRESHOLD
    small_buckets, large_buckets = (
        signatures.filter(condition).drop("agreeing")
        for condition in (~is_large, is_large)
    )
    return (
        small_buckets.toDF("set_a", "size_a", "signature")
        .join(small_buckets.toDF("set_b", "size_b", "signature"), "signature")
        .filter(F.col("set_a") < F.col("set_b"))
        .drop("signature")
        .unionByName(
            _find_large_bucket_pairs(large_buckets, members_with_size, min_percent)
        )
        .filter(
            F.least("size_a", "size_b") * 100
            >= F.greatest("size_a", "size_b") * min_percent
        )
        .distinct()
    )


def _find_large_bucket_pairs(
    large_buckets: DataFrame, members_with_size: DataFrame, min_percent: int
) -> DataFrame:
    """Pair sets that share a `signature` and pass a prefix filter, which has no false negatives.

    Two sets with n common members share one that is not among the n - 1 most frequent of either.
    For a threshold t, n is at least t times the larger set's size and 2t / (1 + t) times the
    smaller set's size.
    """
    members = members_with_size.join(
        large_buckets.select("set_id").distinct(), "set_id", "left_semi"
    )
    members_with_frequency = join_summary(
        members, members.groupBy("member").count(), "member"
    )
    ranked = store_and_run(
        members_with_frequency, ["set_id"], ["count", "member"], rank=total(F.lit(1))
    )
    size = F.col("size").cast("long")
    suffix_length = size - F.col("rank") + 1

    def select_prefixes(side: str, in_prefix: Column) -> DataFrame:
        prefix_members = large_buckets.join(
            ranked.filter(in_prefix).select("set_id", "member"), "set_id"
        )
        return prefix_members.select(
            "signature", "member", F.struct("set_id", "size").alias(side)
        )

    smaller = select_prefixes(
        "smaller", suffix_length * (100 + min_percent) >= size * 2 * min_percent
    )
    larger = select_prefixes("larger", suffix_length * 100 >= size * min_percent)
    return (
        smaller.join(larger, ["signature", "member"])
        .filter("(smaller.size, smaller.set_id) < (larger.size, larger.set_id)")
        .select(
            F.least("smaller", "larger").alias("a"),
            F.greatest("smaller", "larger").alias("b"),
        )
        .select("a.*", "b.*")
        .toDF("set_a", "size_a", "set_b", "size_b")
    )


def _count_common_members(pairs: DataFrame, members_with_size: DataFrame) -> DataFrame:
    """Add each pair's intersection size as `common`.

    Chunk counts are powers of two, so each chunk of the larger set maps to one of the smaller set.
    """

    def get_chunk_count(size_col: str) -> Column:
        return F.pow(
            2, F.ceil(F.log2(F.ceil(F.col(size_col) / _MEMBERS_PER_CHUNK)))
        ).cast("long")

    chunk_id = F.pmod(F.xxhash64("member"), get_chunk_count("size"))
    chunks = members_with_size.groupBy("set_id", chunk_id).agg(F.collect_list("member"))
    max_chunks = F.greatest(get_chunk_count("size_a"), get_chunk_count("size_b"))
    chunk_pairs = pairs.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), max_chunks - 1))
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"piece_{side}"]
        chunk_pairs = chunk_pairs.withColumn(
            join_keys[1], F.col("piece") % get_chunk_count(f"size_{side}")
        )
        chunk_pairs = join_summary(
            chunk_pairs, chunks.toDF(*join_keys, f"members_{side}"), join_keys
        )
    intersection_size = F.size(F.array_intersect("members_a", "members_b"))
    return chunk_pairs.groupBy(*pairs.columns).agg(
        F.sum(intersection_size).alias("common")
    )
