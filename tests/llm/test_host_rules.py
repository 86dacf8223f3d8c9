"""Test the quality rules against a pure-Python reference implementation."""

from collections import Counter
from random import Random
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.host_rules import (
    METRICS,
    BetaPrior,
    host_verdicts,
    evaluate_documents,
    keep_passing,
    build_verdict_table,
)
from tests.llm.samples import (
    make_documents_df,
    low_quality_text,
    physical_plan,
    prose,
    split_words,
)
from tests.support import collect_sorted, tables_written


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = Random(1)
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a a a a",
        "a b c\na b c\n a b c\r\na b c",
        "é\xa0😀 \x1c #<>",
    ]
    texts += [
        "".join(rng.choices("ab# \n\x0b", k=rng.randrange(80))) for _ in range(200)
    ]
    texts += [prose(rng, 200_000)]
    evaluated_df = evaluate_documents(
        make_documents_df(spark, [(n, text, "s") for n, text in enumerate(texts)])
    )
    assert collect_sorted(
        evaluated_df.select("doc_id", "verdict.*"), "doc_id", *METRICS
    ) == [(n, *reference_text_metrics(text)) for n, text in enumerate(texts)]


def test_thresholds_are_inclusive(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([f"w{n}" for n in range(num_distinct)] + ["x"] * num_repeated)

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
    ]
    assert collect_sorted(keep_passing(make_documents_df(spark, rows)), "doc_id") == [
        (2,),
        (3,),
    ]


@pytest.fixture(scope="module")
def hosts(spark):
    rng, rows = Random(2), []
    for host in range(12):
        rows += [
            (low_quality_text(rng, 0) if n < host else prose(rng, 80), f"h{host}")
            for n in range(40)
        ]
    rows += [(low_quality_text(rng, 0), "farm") for _ in range(57)] + [
        (prose(rng, 80), "farm")
    ] * 3
    rows += [(low_quality_text(rng, 0), "small")] * 2 + [(prose(rng, 80), "small")]
    rows += [(low_quality_text(rng, 0), None)] * 50 + [
        (prose(rng, 80), None),
        (None, None),
    ]
    return make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])


def test_high_failure_rate_rejects_large_host_but_not_small_host(hosts):
    verdicts = {row.host: row for row in host_verdicts(hosts).collect()}
    assert [host for host, row in verdicts.items() if not row.kept] == ["farm"]
    assert verdicts["small"].failures == 2 and verdicts["small"].failure_rate < 0.55
    pass_counts = dict(collect_sorted(keep_passing(hosts).groupBy("source").count()))
    assert "farm" not in pass_counts and (
        pass_counts["small"],
        pass_counts["h0"],
        pass_counts[None],
    ) == (3, 40, 51)


def test_job_matches_reference_shrinkage_with_rejected_host(spark, hosts, tmp_path):
    hosts.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [row for row in collect_sorted(hosts) if row[2]]
    doc_counts = Counter(host for _, _, host in rows)
    failures = Counter(
        host for _, text, host in rows if reference_text_metrics(text)[2]
    )
    rates = [failures[host] / count for host, count in doc_counts.items()]
    mean = fmean(rates)
    mean_inverse_count = fmean(1 / count for count in doc_counts.values())
    correlation = (pvariance(rates) / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / correlation - 1
    expected_rates = [
        (failures[host] + mean * strength) / (doc_counts[host] + strength)
        for *_, host in rows
    ]

    result_df = jobs.rule_verdicts(spark, str(tmp_path)).dropna(
        subset="host_failure_rate"
    )
    columns = ["doc_id", "host_failure_rate", "kept", "base_failed"]
    _, actual_rates, kept_flags, failed_flags = zip(
        *collect_sorted(result_df, *columns)
    )
    assert (
        actual_rates == pytest.approx(expected_rates)
        and not any(failed_flags)
        and kept_flags.count(False) == 60
    )
    assert list(kept_flags) == [1 - rate >= (1 - mean) / 2 for rate in expected_rates]


def test_verdicts_are_unchanged_without_broadcast(hosts, no_broadcasts):
    passing_df = keep_passing(hosts)
    assert "Broadcast" not in physical_plan(passing_df)
    assert passing_df.count() == hosts.count() - 61


def test_verdict_table_matches_evaluate_documents(spark, hosts):
    edge_case_df = hosts.union(
        make_documents_df(spark, [(None, "", "farm"), (None, None, "h0")] * 2)
    )
    collision_df = edge_case_df.withColumns(
        {name: F.lit(7) for name in ("key", "host", "measures", "of_host")}
    )
    expected_df = evaluate_documents(collision_df).select("doc_id", "verdict")
    assert Counter(build_verdict_table(collision_df).collect()) == Counter(
        expected_df.collect()
    )
    assert build_verdict_table(make_documents_df(spark, [])).isEmpty()


def test_prior_recovers_beta_distribution_parameters():
    rng = Random(3)
    rates = [rng.binomialvariate(30, rng.betavariate(2, 8)) / 30 for _ in range(20_000)]
    mean = sum(rates) / len(rates)
    variance = sum((rate - mean) ** 2 for rate in rates) / len(rates)
    prior = BetaPrior.from_moments(mean, variance, 1 / 30)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.06)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    row = (None, prose(Random(4), 60), "s")
    column_names = [
        "verdict",
        "n_words",
        "_host",
        "_measures",
        "key",
        "value",
        "host",
        "_lookup_key",
    ]
    collision_df = make_documents_df(spark, [row, row]).withColumns(
        {name: F.lit(7) for name in column_names}
    )
    assert collect_sorted(keep_passing(collision_df)) == collect_sorted(collision_df)
    assert keep_passing(collision_df).columns == collision_df.columns
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()


def test_rule_verdicts_job_on_sample_corpus(spark, data_dir, monkeypatch):
    corpus_dir = str(data_dir / "sf0.001")
    expected = []
    for doc_id, text in collect_sorted(
        jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        metrics = reference_text_metrics(text)
        failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        expected.append((doc_id, *metrics, failed, not failed))
    with tables_written(monkeypatch) as writes:
        result_df = jobs.rule_verdicts(spark, corpus_dir)
    plans = [physical_plan(result_df), *(plan for plan, _ in writes)]
    assert sum(plan.count("ArrowEvalPython") for plan in plans) == 1
    assert (
        collect_sorted(result_df, "doc_id", *METRICS, "base_failed", "kept") == expected
    )
