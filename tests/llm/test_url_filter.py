"""Tests for URL rule matching against a linear scan of all rules. All URLs are synthetic."""

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from motecast.llm.url_filter import ALLOW, BLOCK, classify_urls
from motecast.scratch import create_local_table
from tests.builders import settings
from tests.llm.corpus import with_clashing_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
HOSTS = [
    "org",
    "a.org",
    "b.a.org",
    "ba.org",
    "A.ORG",
    "É.org",
    "a.org:80",
    "a.org.",
    "x.y.z.w.v.b.a.org",
    "com",
    "",
]
PATHS = [
    "",
    "/",
    "/e",
    "/en/1",
    "/en/12/x",
    "/EN/",
    "/é/",
    "?q=/en/1",
    "#/en/1",
    "/x?u=http://com/",
    "/p" * 50_000,
]
RULE_ROWS = [
    ("org", "/", ALLOW),
    ("a.org", "/en/1", BLOCK),
    ("b.a.org", "/en", ALLOW),
    ("com", "", BLOCK),
]
RULE_ROWS += [
    ("org", "/é", BLOCK),
    *((f"other{i}.net", "/", BLOCK) for i in range(600)),
]


def expected_row(page_id, url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if "://" in (url or "")
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, ALLOW))[-2:]


@pytest.mark.parametrize("is_large", [False, True])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("tiny_slices")
    urls = [
        f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)
    ] + [None, "", "a.org/en/1"]
    rows = [*enumerate(urls), (3, urls[3]), (None, urls[3]), (None, None), (None, None)]
    pages = with_clashing_columns(create_local_table(spark, rows, PAGES))
    result = classify_urls(
        pages,
        create_local_table(spark, RULE_ROWS, RULES),
        prefix_bytes=1 if is_large else 4,
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        expected_row(*row, RULE_ROWS) for row in rows
    )


def test_block_takes_precedence_on_tie_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A.org", None, ALLOW),
        ("a.org", "", BLOCK),
        (None, "/x", BLOCK),
        ("a.org", "/x", "maybe"),
    ]
    result = classify_urls(
        create_local_table(spark, [(1, "http://a.org/x")], PAGES),
        create_local_table(spark, rules, RULES),
    )
    assert result.collect() == [(1, "a.org", "/x", "a.org", BLOCK)]


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages = create_local_table(spark, [(1, "http://a.org/x")], PAGES)
    rules = create_local_table(spark, RULE_ROWS, RULES)
    assert classify_urls(pages, rules.limit(0), default=BLOCK).collect() == [
        (1, "a.org", "/x", None, BLOCK)
    ]
    assert classify_urls(pages.limit(0), rules).collect() == []


def test_duplicate_rows_do_not_skew_output_partitions(spark):
    pages = spark.range(4000, numPartitions=40).selectExpr(
        "bigint(NULL) AS page_id", "if(id < 0, '', NULL) AS url"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        classified = classify_urls(pages, create_local_table(spark, RULE_ROWS, RULES))
        rows_per_partition = [
            row["count"]
            for row in classified.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 4000
    assert max(rows_per_partition) < 2000
