"""Tests for URL rules and Bloom filter cascades. All URLs are synthetic."""

import random

from pyspark.sql.functions import array, col, lit

from tests.builders import create_df
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import read_sample_rows
from tillwise.cli import main
from tillwise.llm import jobs
from tillwise.llm.__main__ import REPORTS
from tillwise.llm.bloom_cascade import BloomCascade, fingerprint
from tillwise.llm.url_filter import apply_url_rules, create_rule_table

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http:///en/",
    "http://net",
    "http://net/",
    "http://a.net?x=/",
    "http://A.Example.NET/en/#top",
    "http://a.example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://Éxample.org/fr/é",
    "http://planet/",
    "http://a..net/\nb",
    "see ftp://example.com/de/?next=http://example.net/en/",
    "http://" + "a." * 5_000 + "example.com/de/" + "b" * 50_000,
]


def create_pages_df(spark, pages):
    conflicting_columns = {
        name: lit(name) for name in ("host", "path", "rule", "verdict", "keys")
    }
    return create_df(spark, "page_id long, url string", pages).withColumns(
        conflicting_columns
    )


def assert_url_verdicts(result_df, pages, rules):
    assert_rows_equal(
        result_df,
        [(page_id, *brute_force.classify_url(url, rules)) for page_id, url in pages],
    )


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    pages = [*enumerate(EDGE_CASE_URLS), (None, "http://a.net/"), (6, "http://net/")]
    result_df = apply_url_rules(
        create_pages_df(spark, pages), create_rule_table(spark, jobs.URL_RULES)
    )
    assert_url_verdicts(result_df, pages, jobs.URL_RULES)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_overlapping_and_conflicting_rules_match_brute_force(spark):
    rng = random.Random(2)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "cc", "d", "e"], k=rng.randint(2, max_labels))
        )
        return host, "".join(f"/{rng.choice('xyz')}" for _ in range(rng.randint(0, 2)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path(4)))
        for page_id in range(3_000)
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", ""),
        ("block", "a", "b"),
        ("block", "a.a/x", ""),
    ]
    assert_url_verdicts(
        apply_url_rules(
            create_pages_df(spark, pages),
            create_rule_table(spark, rules + invalid_rules),
        ),
        pages,
        rules,
    )


def test_cascade_is_exact_on_universe_despite_high_false_positive_rate(spark):
    universe_df = spark.range(30_000).withColumn(
        "key", fingerprint(col("id").cast("string"))
    )
    cascade = BloomCascade.build(
        universe_df.filter("id % 7 = 0"), universe_df, first_error_rate=0.3
    )
    assert len(cascade.levels) >= 4
    assert universe_df.filter(
        cascade.contains_each(spark, array("key"))[0] != (col("id") % 7 == 0)
    ).isEmpty()


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rule_table(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    default_verdict_df = apply_url_rules(
        create_pages_df(spark, [(1, "http://a.net/")]),
        create_rule_table(spark, []),
        default="block",
    )
    assert_rows_equal(default_verdict_df, [(1, "a.net", "/", None, "block")])


def test_url_filter_report_matches_brute_force_on_sample_data(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    assert_url_verdicts(jobs.url_filter(spark, sample_dir), pages, jobs.URL_RULES)


def test_cli_accepts_custom_rules(spark, sample_dir, output_dir):
    options = ["--rules", '[{"verdict": "block", "host": "org"}]', "--save", output_dir]
    main(
        ["url_filter", sample_dir, *options],
        {report.__name__: report for report in REPORTS},
    )
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    assert_url_verdicts(spark.read.parquet(output_dir), pages, [("block", "org", "")])
