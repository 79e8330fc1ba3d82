"""Test URL filtering with site rules and a blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from citemill.llm.urls import BlockedBloomFilter, SiteRule, classify_urls
from tests.helpers import to_multiset
from tests.llm.corpus import uses_python_udf

SITE_RULES = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]
LISTED_URLS = ["http://example.org/a/b?x=1&y=2"] * 2 + [
    "http://example.net/en/1",
    None,
    "nothing",
]
NON_CANONICAL_URL = "https://me@WWW.Example.org.:443//a/b/?y=2&utm_source=z&x=1#top"
URL_CASES = [
    ("HTTP://A.Example.NET/de/É?q#f", "a.example.net", "/de/É", "net/", "block", False),
    (
        "http://example.net/en/1",
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        True,
    ),
    ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block", False),
    ("http://example.net?to=http://x/", "example.net", "", None, "allow", False),
    ("http://Éxample.planet/", "Éxample.planet", "/", None, "allow", False),
    (NON_CANONICAL_URL, "me@www.example.org.:443", "//a/b/", None, "block", True),
    (NON_CANONICAL_URL, "me@www.example.org.:443", "//a/b/", None, "block", True),
    ("http://example.org/a/b?x=1", "example.org", "/a/b", None, "allow", False),
    ("http://example.org/A/b?x=1&y=2", "example.org", "/A/b", None, "allow", False),
    ("://net/" + "x\n" * 50_000, "net", "/" + "x\n" * 50_000, "net/", "block", False),
    *[
        (url, "", "", None, "allow", False)
        for url in (None, "", "nothing", "example.net/en/")
    ],
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url STRING")


def numbered(spark, *range_args):
    return spark.range(*range_args).select(
        "id", F.format_string("x://h.test/%d", "id").alias("url")
    )


def test_site_rules_take_precedence_over_blocklist(spark):
    pages_df = create_urls_df(spark, [case[0] for case in URL_CASES])
    pages_df = pages_df.withColumns({"key": F.lit(1), "host": F.lit(2)})
    result_df = classify_urls(pages_df, create_urls_df(spark, LISTED_URLS), SITE_RULES)
    assert to_multiset(result_df) == to_multiset(
        (url, 1, *rest) for url, *rest in URL_CASES
    )
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_join_removes_bloom_filter_false_positives(spark, broadcast_bytes):
    hot_key_df = spark.range(3000).select(
        F.lit(3).cast("bigint"), F.lit("x://h.test/3")
    )
    pages_df = numbered(spark, 6000).union(hot_key_df)
    blocklist_df = numbered(spark, 0, 9000, 3)
    result_df = classify_urls(
        pages_df, blocklist_df, bits_per_url=3, broadcast_bytes=broadcast_bytes
    )
    counts_df = result_df.groupBy(F.col("id") % 3 == 0, "verdict").count()
    assert to_multiset(counts_df) == to_multiset(
        [(True, "block", 5000), (False, "allow", 4000)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = numbered(spark, 60_000).withColumnRenamed("url", "key")
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 10000"), n_bits=160_000)
    candidates_df = bloom.test(keys_df, 1 << 20).filter("possible")
    n_members, n_candidates = candidates_df.agg(
        F.count_if(F.col("id") < 10_000), F.count("*")
    ).first()
    assert n_members == 10_000 and n_candidates < 10_200


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_urls_df(spark, LISTED_URLS)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_urls_df(spark, [NON_CANONICAL_URL]), create_urls_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
