"""Allow or block URLs with pattern rules, using only built-in Spark functions.

A rule has a host pattern and a path pattern. It matches a URL whose host is that host or one of its
subdomains, and whose path starts with that path. In both patterns, `*` matches any sequence of
characters and `^` matches a token boundary, where a token is a run of ASCII letters and digits.

A matching URL must contain every complete literal token in the rule, so each rule is indexed by
whichever of those tokens occurs in the fewest URLs. Joining on a URL's tokens gives its candidate
rules, and only their regexes are evaluated. Spark compiles these regexes for each row, so a host or
path without wildcards uses plain string comparison instead.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.llm.frames import (
    join_lookup,
    materialize_lookup,
    configure_session,
    unique_column_name,
)
from shareledger.operators.joins import join_summary
from shareledger.sources.scratch import materialize

_RULE_SCHEMA = "struct<host: string, path: string, verdict: string, priority: int>"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Catch-all token added to every URL. It is the join key for rules with no complete literal token.
_ANY_TOKEN = ""


class Rule(NamedTuple):
    """A URL rule. Precedence goes to the highest `priority`, then the longest rule, then blocks."""

    host: str
    path: str
    verdict: str
    priority: int = 0


# Host keywords that indicate gambling, drugs, pornography, spam or advertising.
BLOCKED_HOST_KEYWORDS = (
    "ads adserver adult bets betting casino pills poker porn spam viagra xxx"
)
BLOCKED_HOST_RULES = [
    Rule(f"*^{word}^*", "", "block", -1) for word in BLOCKED_HOST_KEYWORDS.split()
]


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a small rules DataFrame for `apply_url_rules`. Read large lists from files instead."""
    rules_array = F.array(
        *[F.struct(*map(F.lit, rule)).cast(_RULE_SCHEMA) for rule in rules]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(rules_array.cast(f"array<{_RULE_SCHEMA}>"))
    )


def parse_host_and_path(url: Column) -> Column:
    """Parse a URL into its `host` (A-Z lowercased) and `path`. Both are empty if it lacks `://`."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.struct(
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
    into: str = "judged",
) -> DataFrame:
    """Add a struct `into` with `host`, `path` and the best match's `rule`, `priority`, `verdict`.

    `rules_df` has the fields of `Rule` and can be any size. Rules with a null host or verdict are
    ignored, and a null path is treated as empty. An unmatched URL gets a null rule and the
    `default` verdict. A null or empty URL has an empty host and path, and long URLs are not
    truncated. Duplicate rows get the same verdict, and empty input produces empty output. Input
    columns are preserved, except that an existing `into` column is replaced.
    """
    configure_session(pages_df.sparkSession)
    parsed_url = parse_host_and_path(F.col(url))
    urls_df = materialize(pages_df.select(parsed_url.alias("key")).distinct())
    best_matches_df = (
        find_candidate_rules(urls_df, rules_df)
        .filter(_matches_pattern(F.col("key"), F.col("pattern")))
        .groupBy("key")
        .agg(F.max("precedence").alias("value"))
    )
    match_col = unique_column_name(pages_df, "_winner")
    best_match = F.col(match_col)
    result = F.struct(
        parsed_url.host.alias("host"),
        parsed_url.path.alias("path"),
        best_match.rule.alias("rule"),
        best_match.priority.alias("priority"),
        F.coalesce(best_match.verdict, F.lit(default)).alias("verdict"),
    )
    return (
        join_lookup(pages_df, parsed_url, best_matches_df, match_col)
        .withColumn(into, result)
        .drop(match_col)
    )


def find_candidate_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each distinct parsed URL (`key`) to the rules indexed by any of its tokens."""
    url_tokens = F.regexp_extract_all(
        F.concat("key.host", "key.path"), F.lit(_TOKEN_PATTERN), 0
    )
    url_tokens_df = urls_df.select(
        "key",
        F.explode(F.array_append(F.array_distinct(url_tokens), _ANY_TOKEN)).alias(
            "token"
        ),
    )
    compiled_rules_df = _compile_rules(rules_df)
    rule_tokens_df = materialize_lookup(compiled_rules_df.select("token").distinct())
    token_counts_df = (
        url_tokens_df.join(rule_tokens_df, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    frequency_order = F.struct(F.coalesce("count", F.lit(0)), "token")
    rule_index_df = (
        join_summary(compiled_rules_df, token_counts_df, "token", "left")
        .groupBy("pattern", "precedence")
        .agg(F.min_by("token", frequency_order).alias("token"))
    )
    return url_tokens_df.join(materialize_lookup(rule_index_df), "token")


def _matches_pattern(url: Column, pattern: Column) -> Column:
    in_domain = (url.host == pattern.host) | url.host.endswith(
        F.concat(F.lit("."), pattern.host)
    )
    # A literal pattern has a null regex, so regexp_like returns null without compiling anything.
    host_matches = F.coalesce(F.regexp_like(url.host, pattern.host_regex), in_domain)
    path_matches = F.coalesce(
        F.regexp_like(url.path, pattern.path_regex), url.path.startswith(pattern.path)
    )
    return host_matches & path_matches


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Return each rule's `pattern` and `precedence`, with one row per candidate index `token`."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    # Paths match by prefix, so the last token of a rule's path may be part of a longer URL token.
    literal_tokens = F.regexp_extract_all(
        F.concat(host, F.lit(" "), path, F.lit("*")), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    tokens = F.when(F.size(literal_tokens) > 0, literal_tokens).otherwise(
        F.array(F.lit(_ANY_TOKEN))
    )
    host_anchor = F.when(host.startswith("*"), r"(?s)\A").otherwise(r"(?s)(?:\A|\.)")
    precedence = F.struct(
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.length(F.concat(host, path)).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )
    pattern = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.concat(host_anchor, _wildcard_to_regex(host), F.lit(r"\z")).alias(
            "host_regex"
        ),
        F.concat(F.lit(r"(?s)\A"), _wildcard_to_regex(path)).alias("path_regex"),
    )
    return rules_df.dropna(subset=["host", "verdict"]).select(
        pattern.alias("pattern"),
        precedence.alias("precedence"),
        F.explode(tokens).alias("token"),
    )


def _wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex, or return null if it has no wildcards."""
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?$|]", r"\\$0")
    regex = F.replace(
        F.replace(escaped, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(_TOKEN_BOUNDARY_PATTERN),
    )
    return F.when(pattern.contains("*") | pattern.contains("^"), regex)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
