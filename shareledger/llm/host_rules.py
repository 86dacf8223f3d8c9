"""Quality rules that filter documents by their text metrics and their host's failure rate.

Two base rules reject a document outright: too few words, and too much repetition. Three more are
weak signals for a single document, since valid code or tables fail them too, but strong signals for
a host that fails them consistently. Failures are counted per host, and each host's rate is shrunk
toward a beta prior fitted to all hosts, so that a small host isn't rejected for a few bad documents.

Functions that return the text scan it twice, once to count failures and once to evaluate documents,
to avoid materializing it. `build_verdict_table` returns no text, so it computes metrics only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.llm.frames import (
    join_lookup,
    configure_session,
    unique_column_name,
    sanitize_text,
)
from shareledger.llm.words import Words
from shareledger.sources.scratch import materialize, materialize_with_metrics

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A host is rejected if its smoothed pass rate is below `min_host_pass_ratio` times that of the
    average host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_lines: int = 10
    max_mean_word_length: int = 20
    min_host_pass_ratio: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def any_failed(self, metrics: Column) -> Column:
        return (
            self.base_failed(metrics)
            | (100 * metrics.n_symbols > self.max_symbol_percent * metrics.word_chars)
            | (metrics.n_dup_lines > self.max_dup_lines)
            | (metrics.word_chars > self.max_mean_word_length * metrics.n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with `strength` as a pseudo-count of documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, inverse_size: float
    ) -> "BetaPrior":
        """Fit to host failure rates by the method of moments, subtracting sampling variance."""
        max_variance = mean * (1 - mean)
        between_host_variance = variance - max_variance * inverse_size
        if between_host_variance <= 0 or inverse_size >= 1:
            return cls(mean, _STRONGEST_PRIOR)
        strength = max_variance * (1 - inverse_size) / between_host_variance - 1
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, failure_count: Column, document_count: Column) -> Column:
        return (failure_count + self.mean * self.strength) / (
            document_count + self.strength
        )


def compute_metrics(text: Column | str) -> Column:
    """Compute a struct of `METRICS` over the full text. All are zero for null or empty text."""
    schema = ", ".join(f"{name} long" for name in METRICS)
    return F.arrow_udf(_compute_batch_metrics, schema)(sanitize_text(text))


def host_verdicts(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return `documents`, `failures`, smoothed `failure_rate` and a `kept` flag per `host`."""
    return _evaluate_hosts(_select_host_metrics(documents_df, text, host), rules)


def _select_host_metrics(
    documents_df: DataFrame, text: str, host: str, *extra_cols: Column
) -> DataFrame:
    configure_session(documents_df.sparkSession)
    return documents_df.select(
        F.col(host).cast("string").alias("host"),
        compute_metrics(text).alias("measures"),
        *extra_cols,
    )


def _evaluate_hosts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    counts_df = (
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(rules.any_failed(F.col("measures"))).alias("failures"),
        )
    )
    rate = F.col("failures") / F.col("documents")
    counts_df, moments = materialize_with_metrics(
        counts_df,
        mean=F.avg(rate),
        variance=F.var_pop(rate),
        inverse_size=F.avg(1 / F.col("documents")),
    )
    # Round to remove floating-point differences caused by task completion order.
    prior = BetaPrior.from_moments(
        **{k: round(v or 0.0, 10) for k, v in moments.items()}
    )
    smoothed_rate = prior.shrink(F.col("failures"), F.col("documents"))
    is_kept = 1 - smoothed_rate >= rules.min_host_pass_ratio * (1 - prior.mean)
    return counts_df.withColumns({"failure_rate": smoothed_rate, "kept": is_kept})


def evaluate_documents(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    host: str = "source",
    into: str = "verdict",
) -> DataFrame:
    """Apply the quality rules and add each document's verdict as the struct column `into`.

    The struct holds the `METRICS`, `base_failed`, `kept`, `host_failure_rate` and `host_kept`.

    A document is kept if it passes the base rules and its host is kept. Null or empty text has no
    words and fails. Text is never truncated. A document with a null host is excluded from host
    statistics and evaluated on the base rules only. A value equal to a threshold passes. Duplicate
    rows are each counted and get the same verdict, and empty input returns empty output. All other
    columns pass through, except an existing column named `into`, which is replaced.
    """
    host_lookup_df = _build_host_lookup(
        host_verdicts(documents_df, rules, text=text, host=host)
    )
    metrics_col = unique_column_name(documents_df, "_measures")
    host_verdict_col = unique_column_name(documents_df, "_host")
    joined_df = join_lookup(
        documents_df, F.col(host).cast("string"), host_lookup_df, host_verdict_col
    )
    verdict = _build_verdict(rules, F.col(metrics_col), F.col(host_verdict_col))
    return (
        joined_df.withColumn(metrics_col, compute_metrics(text))
        .withColumn(into, verdict)
        .drop(metrics_col, host_verdict_col)
    )


def build_verdict_table(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return each document's `key` and `verdict`, scanning the text only once.

    Verdicts match `evaluate_documents`. Keys only pass through, so they may be null or duplicated.
    """
    metrics_df = materialize(
        _select_host_metrics(documents_df, text, host, F.col(key).alias("key"))
    )
    host_lookup_df = _build_host_lookup(_evaluate_hosts(metrics_df, rules))
    verdict = _build_verdict(rules, F.col("measures"), F.col("of_host"))
    return join_lookup(metrics_df, F.col("host"), host_lookup_df, "of_host").select(
        "key", verdict.alias("verdict")
    )


def keep_passing(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Filter to the documents that `evaluate_documents` keeps, leaving columns unchanged."""
    verdict_col = unique_column_name(documents_df, "verdict")
    evaluated_df = evaluate_documents(
        documents_df, rules, text=text, host=host, into=verdict_col
    )
    return evaluated_df.filter(F.col(verdict_col).kept).drop(verdict_col)


def _build_host_lookup(hosts_df: DataFrame) -> DataFrame:
    return hosts_df.select(
        F.col("host").alias("key"), F.struct("failure_rate", "kept").alias("value")
    )


def _build_verdict(
    rules: QualityRules, metrics: Column, host_verdict: Column
) -> Column:
    base_failed = rules.base_failed(metrics)
    host_kept = F.coalesce(host_verdict.kept, F.lit(True))
    return F.struct(
        *[metrics[name].alias(name) for name in METRICS],
        base_failed.alias("base_failed"),
        (~base_failed & host_kept).alias("kept"),
        host_verdict.failure_rate.alias("host_failure_rate"),
        host_kept.alias("host_kept"),
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL).to_numpy()
    columns = [
        words.counts,
        words.total(word_lengths[words.codes]),
        words.total(symbol_counts[words.codes]),
        _count_duplicate_lines(texts),
        words.total(words.in_repeated_window(_REPEAT_WINDOW)),
    ]
    return pa.StructArray.from_arrays(columns, METRICS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = max(len(encoded.dictionary), 1)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (pc.list_parent_indices(lines).to_numpy() * n_distinct + codes)[has_word[codes]]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // n_distinct, minlength=len(texts)
    )
