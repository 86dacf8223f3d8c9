"""Detect likely duplicate direct holders, since registration does not check for matching names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.functions.text import normalize_name
from shareledger.operators.joins import join_summary
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize

_NAME_COLUMNS = ["first_name", "last_name"]


def duplicate_direct_holders(ledger: Ledger) -> DataFrame:
    """Return the best match for each direct holder whose name matches a holder with a lower ID.

    Names are normalized for case, surrounding spaces and Unicode form. They match if the first
    names are equal and the last names have a Levenshtein `distance` of 0 or 1.
    Exact matches take precedence, and ties are broken by lowest ID.
    """
    holders = materialize(
        ledger.direct_holder.select(
            "direct_holder_id", *[normalize_name(c).alias(c) for c in _NAME_COLUMNS]
        )
    ).filter((F.col("first_name") != "") & (F.col("last_name") != ""))
    names = holders.groupBy(*_NAME_COLUMNS).agg(
        F.min("direct_holder_id").alias("first_id")
    )
    name_matches = names.join(_find_earlier_fuzzy_matches(names), "first_id", "left")
    is_exact = F.col("direct_holder_id") > F.col("first_id")
    return (
        join_summary(holders, name_matches, _NAME_COLUMNS)
        .select(
            "direct_holder_id",
            F.when(is_exact, F.col("first_id"))
            .otherwise(F.col("near_id"))
            .alias("matched_id"),
            F.when(is_exact, 0).otherwise(1).alias("distance"),
        )
        .filter(F.col("matched_id").isNotNull())
    )


def _find_earlier_fuzzy_matches(names: DataFrame) -> DataFrame:
    """Map each name's `first_id` to `near_id`, the smallest lower ID at edit distance 1.

    Each last name is expanded into patterns with a wildcard at each character and insertion point.
    Two distinct names are one edit apart if and only if they share a pattern, so taking the minimum
    ID per pattern avoids pairwise comparison. The number of names per pattern is bounded by the
    alphabet size plus one.
    """
    prefix_len = F.col("kept")
    prefix = F.substring("last_name", 1, prefix_len)
    suffix = F.substr(F.col("last_name"), prefix_len + F.col("replaced") + 1)
    # Hash to 128 bits so the shuffle key stays small regardless of name length.
    pattern = F.md5(
        F.concat_ws(
            ":", F.length("first_name"), prefix_len, "first_name", prefix, suffix
        )
    )
    patterns = (
        names.withColumn("replaced", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn(
            "kept",
            F.explode(F.sequence(F.lit(0), F.length("last_name") - F.col("replaced"))),
        )
        .select("first_id", F.unhex(pattern).alias("pattern"))
    )
    return (
        patterns.withColumn(
            "near_id", F.min("first_id").over(Window.partitionBy("pattern"))
        )
        .filter(F.col("near_id") < F.col("first_id"))
        .groupBy("first_id")
        .agg(F.min("near_id").alias("near_id"))
    )
