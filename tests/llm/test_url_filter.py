"""Tests for the indexed URL filter, compared with brute-force rule matching."""

import re
from random import Random

from pyspark.sql import functions as F

from shareledger.llm import jobs
from shareledger.llm.jobs_sql import URL_VERDICTS
from shareledger.llm.url_filter import (
    Rule,
    parse_host_and_path,
    find_candidate_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.samples import sql_rows
from tests.support import make_df, collect_sorted

PAGE = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string, priority int"


def run_url_filter(spark, urls, rules_df):
    result_df = apply_url_rules(make_df(spark, PAGE, enumerate(urls)), rules_df)
    columns = ["page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict"]
    return [row[1:] for row in collect_sorted(result_df, *columns)]


def test_site_rule_edge_cases(spark):
    long_path = "/en/" + "x-" * 200_000
    # The URLs are synthetic.
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://a.net\n/": ("a.net\n", "/", None, "allow"),
        "HTTP://É.Example.NET/en/1#/": (
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example-com/de/": ("example-com", "/de/", None, "allow"),
        "://x.org/fr/http://a.net/": ("x.org", "/fr/http://a.net/", "org/fr/", "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    assert run_url_filter(
        spark, cases, create_rule_table(spark, jobs.SITE_RULES)
    ) == list(cases.values())


def test_random_patterns_match_brute_force(spark, no_broadcasts):
    rng = Random(1)

    def random_part(separators, tokens=("a", "b", "ab", "c1")):
        return "".join(
            rng.choice(separators) + rng.choice(tokens)
            for _ in range(rng.randint(1, 3))
        )

    def to_regex(pattern):
        wildcards = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        return "".join(wildcards.get(char) or re.escape(char) for char in pattern)

    url_parts = [
        (random_part(".-")[1:], "/" + random_part("/+(")[1:]) for _ in range(300)
    ]
    rules = [
        Rule(
            random_part("..-*^")[1:],
            "/" + random_part("/*^+(")[1:],
            rng.choice(["allow", "block"]),
            n % 2,
        )
        for n in range(300)
    ] + [Rule("*", "/*b", "block", -1), Rule("*1", "", "block", -1)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (
                rule.priority,
                len(rule.host + rule.path),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if re.search(rf"(^|\.){to_regex(rule.host)}$", host)
            and re.match(to_regex(rule.path), path)
        ]
        _, _, verdict, rule_name = max(matching_rules, default=(0, 0, "allow", None))
        expected.append((host, path, rule_name, verdict))
    assert len({rule_name for _, _, rule_name, _ in expected}) > 20
    urls = [f"http://{host}{path}" for host, path in url_parts]
    assert run_url_filter(spark, urls, make_df(spark, RULE_SCHEMA, rules)) == expected


def test_candidate_rules_are_looked_up_by_rare_tokens_only(spark):
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [(f"site{n}.example.com", "/", "block", 0) for n in range(500)],
    )
    pages_df = make_df(
        spark, PAGE, [(n, f"http://site{n}.example.com/") for n in range(1000)]
    )
    assert (
        find_candidate_rules(
            pages_df.select(parse_host_and_path(F.col("url")).alias("key")), rules_df
        ).count()
        == 500
    )


def test_regex_is_built_only_for_parts_with_wildcards(spark):
    rules = [
        ("a.net", "/x", "block", 0),
        ("*a.net", "/x", "block", 1),
        ("net", "/x^", "block", 2),
    ]
    url_parts_df = make_df(spark, PAGE, [(1, "http://a.net/x")]).select(
        parse_host_and_path(F.col("url"))
    )
    candidates_df = find_candidate_rules(
        url_parts_df.toDF("key"), make_df(spark, RULE_SCHEMA, rules)
    )
    has_regex_df = candidates_df.select(
        "precedence.priority",
        F.isnotnull("pattern.host_regex"),
        F.isnotnull("pattern.path_regex"),
    )
    assert collect_sorted(has_regex_df) == [
        (0, False, False),
        (1, True, False),
        (2, False, True),
    ]


def test_edge_case_rules_duplicates_column_collisions_and_empty_input(spark):
    rules = [
        ("a.net", None, "allow"),
        ("A.NET", "", "block"),
        (None, "/", "block"),
        ("net", "/x"),
    ]
    pages_df = make_df(spark, PAGE, [(None, "http://a.net/x")] * 2)
    colliding_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "key", "token", "_winner")}
    )
    result_df = apply_url_rules(colliding_df, make_df(spark, RULE_SCHEMA, rules * 2))
    assert result_df.columns == [*colliding_df.columns, "judged"]
    assert (
        collect_sorted(result_df, "host", "judged.rule", "judged.verdict")
        == [(1, "a.net", "block")] * 2
    )
    assert run_url_filter(spark, [], create_rule_table(spark, jobs.SITE_RULES)) == []
    assert run_url_filter(spark, ["x://y"], create_rule_table(spark, [])) == [
        ("y", "", None, "allow")
    ]


def test_job_matches_reference_sql_without_python_workers(
    spark, data_dir, tmp_path, no_python
):
    input_dir = str(data_dir / "sf0.01")
    jobs.url_verdicts(spark, input_dir).write.parquet(
        output_dir := str(tmp_path / "verdicts")
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == sql_rows(
        URL_VERDICTS, input_dir
    )
