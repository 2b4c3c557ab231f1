"""Tests for URL parsing, rule matching and hierarchical shrinkage of host reputation. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from peerscreen.llm.queries import URL_RULES, url_verdicts
from peerscreen.llm.reputation import HostReputation, is_mostly_prose
from peerscreen.llm.tables import select_aliased
from peerscreen.llm.urls import ALLOW, BLOCK, UrlRule, extract_site_levels
from tests.helpers import assert_rows_equal, read_table, records
from tests.llm.corpus import (
    assert_columns_pass_through,
    generate_prose,
    with_conflicting_columns,
)

OUTCOMES_SCHEMA = "url string, good boolean"


def plain_ruling(url):
    _, separator, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if separator else ""
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else ALLOW


def make_host_pages(host, n_good, n_bad):
    return [(f"https://{host}/{n}", n < n_good) for n in range(n_good + n_bad)]


def evaluate_hosts(reputation, spark, hosts):
    pages = spark.createDataFrame(
        [(f"http://{host}/new",) for host in hosts], "url string"
    )
    return {row["host"]: row for row in records(reputation.judge(pages))}


@pytest.fixture(scope="module")
def ignorant(spark):
    return HostReputation.fit(spark.createDataFrame([], OUTCOMES_SCHEMA))


def test_url_verdicts_match_python_reference(spark, sample_dir):
    expected = [
        (page["page_id"], *plain_ruling(page["url"]))
        for page in read_table(sample_dir, "pages")
    ]
    assert_rows_equal(
        url_verdicts(spark, sample_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_edge_case_urls_match_python_reference(spark, ignorant):
    urls = [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "http://example.net?/en/",
        "x://NET/",
        "HTTP://WWW.Example.NET/en/a?b#c",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://internet/",
        "http://example.net:80/x",
        "http://É.ORG/fr/#/",
        "a?b://example.com/de/://org/fr/",
        "http://a.net/\n",
        "http://" + "a." * 100_000 + "example.com/de/" + "b" * 100_000,
    ]
    actual = ignorant.judge(
        spark.createDataFrame([(url,) for url in urls], "url string"), URL_RULES
    )
    assert_rows_equal(
        actual.select("host", "path", "rule", "verdict"), map(plain_ruling, urls)
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark, ignorant):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "org", "/x")]
    actual = ignorant.judge(
        spark.createDataFrame([("http://a.org/x",)], "url string"), rules
    )
    assert_rows_equal(
        actual.select("rule", "verdict", "good_share"), [("org/x", BLOCK, 0.5)]
    )


def test_extracts_suffix_domain_and_site(spark):
    expected = [
        ("me@www.shop.co.uk.:8080", "co.uk", "shop.co.uk", "www.shop.co.uk"),
        ("a.b.example.com", "com", "example.com", "a.b.example.com"),
        ("192.0.2.7:80", "", "192.0.2.7", "192.0.2.7"),
        ("[::1]:80", "", "[::1]", "[::1]"),
        ("localhost", "localhost", "localhost", "localhost"),
        ("", "", "", ""),
    ]
    hosts = spark.createDataFrame([row[:1] for row in expected], "host string")
    assert_rows_equal(
        select_aliased(hosts, {"host": col("host")} | extract_site_levels(col("host"))),
        expected,
    )


def make_spam_farm_rows():
    rows = [
        page for n in range(12) for page in make_host_pages(f"s{n}.farm.test", 1, 14)
    ]
    rows += [
        page
        for d in "abcdef"
        for n in range(5)
        for page in make_host_pages(f"s{n}.{d}.test", 13 + n % 3, 2)
    ]
    rows += make_host_pages("unlucky.a.test", 0, 1) + make_host_pages(
        "lucky.farm.test", 1, 0
    )
    return rows + [(None, True), ("https://s0.a.test/", None)]


@pytest.mark.usefixtures("either_join")
def test_sparse_and_unseen_sites_fall_back_to_parent_prior(spark):
    expected = dict.fromkeys(
        ["s0.farm.test", "lucky.farm.test", "unseen.farm.test"], BLOCK
    )
    expected |= dict.fromkeys(
        ["s0.a.test", "unlucky.a.test", "unseen.a.test", "unseen.example"], ALLOW
    )
    actual = evaluate_hosts(
        HostReputation.fit(
            spark.createDataFrame(make_spam_farm_rows(), OUTCOMES_SCHEMA)
        ),
        spark,
        expected,
    )
    assert {host: row["verdict"] for host, row in actual.items()} == expected


def test_large_bad_site_is_blocked_individually_and_weakens_parent_prior(spark):
    rows = make_spam_farm_rows() + make_host_pages("huge.a.test", 30, 2970)
    expected = dict.fromkeys(["huge.a.test", "s0.farm.test", "unseen.farm.test"], BLOCK)
    expected |= dict.fromkeys(
        ["s0.a.test", "unlucky.a.test", "unseen.a.test", "lucky.farm.test"], ALLOW
    )
    actual = evaluate_hosts(
        HostReputation.fit(spark.createDataFrame(rows, OUTCOMES_SCHEMA)),
        spark,
        expected,
    )
    assert {host: row["verdict"] for host, row in actual.items()} == expected
    assert actual["huge.a.test"]["good_share_bound"] == pytest.approx(0.01, abs=0.02)
    assert (
        actual["lucky.farm.test"]["good_share"]
        < 0.5
        < actual["lucky.farm.test"]["good_share_bound"]
    )


def test_fit_recovers_prior_and_shrinkage_reduces_error(spark):
    rng = random.Random(3)
    shares = {f"s{n}.one.test": rng.betavariate(6, 2) for n in range(600)}
    good_counts = {
        host: sum(rng.random() < share for _ in range(8))
        for host, share in shares.items()
    }
    rows = [
        page
        for host, n in good_counts.items()
        for page in make_host_pages(host, n, 8 - n)
    ]
    reputation = HostReputation.fit(spark.createDataFrame(rows, OUTCOMES_SCHEMA))
    actual = evaluate_hosts(reputation, spark, shares)
    assert reputation.levels[-1].strength == pytest.approx(8, rel=0.3)
    shrunk_error = sum(
        (actual[host]["good_share"] - share) ** 2 for host, share in shares.items()
    )
    assert shrunk_error < 0.6 * sum(
        (good_counts[host] / 8 - share) ** 2 for host, share in shares.items()
    )
    assert sum(
        share <= actual[host]["good_share_bound"] for host, share in shares.items()
    ) >= 0.93 * len(shares)


def test_is_mostly_prose_classifies_pages(spark):
    text = generate_prose(1, 40)
    expected = {
        f'<html><script>var a = "</p>"; {"f(); " * 99}</script><p class="x">{text}</p>': True,
        f"<p>{text.upper()}</p>": False,
        f"<p>{text.replace(' ', '*** ')}</p>": False,
        "<" * 100_000 + "<script " * 20_000: False,
        "": False,
        None: None,
    }
    pages = spark.createDataFrame([(html,) for html in expected], "html string")
    assert_rows_equal(
        pages.select("html", is_mostly_prose(col("html"))), expected.items()
    )


@pytest.mark.usefixtures("either_join")
def test_handles_empty_tables_and_conflicting_columns(spark, ignorant):
    pages = with_conflicting_columns(
        spark.createDataFrame([("http://a.test/",)], "url string")
    )
    assert_columns_pass_through(ignorant.judge(pages), but=["host"])
    assert ignorant.judge(pages.limit(0)).collect() == []
