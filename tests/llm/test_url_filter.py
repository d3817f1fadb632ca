"""Rules and the spread of blocks to aliases. All sites and pages are made up for the tests."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries, url_filter, urls
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table, write_corpus

URL_RULE_CASES = {
    "http://A.Example.NET/en/1?x=/y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.com/de/#/fr/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/den": ("example.com", "/den", None, "allow"),
    "http://É.org/fr/?to=http://x.net/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://bare.net?q=/": ("bare.net", "", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    f"http://long.net/{'x' * 50_000}": (
        "long.net",
        f"/{'x' * 50_000}",
        "net/",
        "block",
    ),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_canonical_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def make_redirect_html(target: str) -> str:
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def test_applies_longest_matching_rule_without_python_udfs(spark, tmp_path, capsys):
    verdicts = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=enumerate(URL_RULE_CASES))
    )

    assert_same_rows(
        collect_rows(verdicts),
        [(n, *row) for n, row in enumerate(URL_RULE_CASES.values())],
    )
    verdicts.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"]
)
def test_block_propagates_to_aliases_unless_allowlisted(spark, max_broadcast_bytes):
    cases = [
        ("http://a.test/1", make_redirect_html("https://bad.test/uncrawled"), "block"),
        ("http://a.test/deep/2", make_canonical_html("../1?utm_source=feed"), "block"),
        ("http://bad.test/ok/3", make_canonical_html("//www.a.test/deep/2/"), "allow"),
        ("http://b.test/4", make_redirect_html("http://bad.test/ok/3"), "block"),
        ("http://bad.test/5", make_canonical_html("http://c.test/6"), "block"),
        ("http://c.test/6", None, "block"),
        (
            "http://c.test/7",
            make_canonical_html("8") + f"<!-- {make_canonical_html('6')} -->",
            "allow",
        ),
        (
            "http://c.test/8",
            make_canonical_html("7") + '<a href="http://bad.test/5">',
            "allow",
        ),
    ]
    pages = table(
        spark, "pages", [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    rules = url_filter.create_rule_table(
        spark, ["bad.test/", "bad.test/ok/"], allow=["bad.test/ok/"]
    )

    links = url_filter.extract_alias_links(pages)
    verdicts = url_filter.with_url_verdict(pages, rules, links, max_broadcast_bytes)

    expected = [(url, verdict) for url, _, verdict in cases]
    assert_same_rows(collect_rows(verdicts.select("url", "verdict")), expected)


def test_url_resolution_matches_urljoin(spark):
    base_url = "https://site.test/a/b/c?q=1"
    hrefs = [
        "d",
        "./d/",
        "../d?x=../y",
        "../../../d",
        "/d",
        "//other.test/d",
        "?p",
        "ftp://x/",
    ]
    references = spark.range(1).select(F.explode(F.lit(hrefs)).alias("reference"))

    resolved = references.select(urls.resolve_url(F.lit(base_url), F.col("reference")))

    assert collect_rows(resolved) == [(urljoin(base_url, href),) for href in hrefs]
