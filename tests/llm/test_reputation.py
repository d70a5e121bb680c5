from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastery.llm import reputation
from roastery.llm.reputation import UrlRule

RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]


def plain_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def plain_rule(host: str, path: str) -> tuple[str | None, str | None]:
    fits = [
        r for r in RULES
        if (host == (name := r.rule.split("/")[0]) or host.endswith("." + name)) and path.startswith(r.rule[len(name) :])
    ]
    best = max(fits, key=lambda r: len(r.rule), default=None)
    return (best.rule, best.verdict) if best else (None, None)


def test_parts_and_rules_equal_plain_ones(spark):
    pieces = ["http", "://", "/", "?", "#", "en/", "de/", "fr/", "example.net", "Example.COM", "x.org", "org", "net", ".", "É", "\n", "@", ":80"]
    urls: list[str | None] = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://WWW.Example.Net/en/1?x#y", "a://b://c/d"]

    @settings(max_examples=400, database=None)
    @given(st.lists(st.sampled_from(pieces), max_size=8))
    def collect(parts):
        urls.append("".join(parts))

    collect()
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r["page_id"]: tuple(r)[1:4] for r in reputation.judge_urls(pages, F.lit(None).cast("boolean"), RULES).collect()}
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        assert found[i] == (host, path, plain_rule(host, path)[0]), url


def test_domain_and_suffix(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "nonco.uk": ("nonco.uk", "uk"), "com": ("com", "com"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = df.select("host", F.regexp_extract("host", reputation.DOMAIN, 0), F.regexp_extract("host", reputation.SUFFIX, 0)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == hosts


def made_up_pages(spark):
    """Hosts of three domains: one domain is bad throughout, one has a single bad host."""
    rows = []
    for host, n, n_bad in [
        ("a.spam.example", 40, 38), ("b.spam.example", 40, 37), ("new.spam.example", 1, 0), ("good.fine.example", 300, 3),
        ("bad.fine.example", 60, 58), ("once.fine.example", 1, 1), ("other.test", 200, 1), ("small.test", 2, 2),
    ]:
        rows += [(len(rows) + i, f"http://{host}/{i}", i < n_bad) for i in range(n)]
    rows += [(10_000 + i, f"http://unseen.fine.example/{i}", None) for i in range(3)] + [(20_000, None, None)]
    return spark.createDataFrame(rows, "page_id bigint, url string, is_bad boolean")


def test_few_pages_are_drawn_to_their_domain(spark):
    pages = made_up_pages(spark).withColumn("host", reputation.url_host(F.col("url")))
    found = {r["host"]: r for r in reputation.host_reputation(pages).collect()}
    assert found["small.test"]["share"] < 1 and found["once.fine.example"]["share"] < found["bad.fine.example"]["share"]
    assert found["new.spam.example"]["share"] > found["unseen.fine.example"]["share"]
    assert all(r["lower"] < r["share"] for r in found.values())
    assert found["bad.fine.example"]["n"] == 60 and found["bad.fine.example"]["bad"] == 58


def test_only_hosts_that_are_surely_bad_are_blocked(spark):
    pages = made_up_pages(spark)
    judged = reputation.judge_urls(pages, F.col("is_bad"))
    assert judged.count() == pages.count()
    blocked = {r["host"] for r in judged.where("verdict = 'block'").select("host").distinct().collect()}
    assert blocked == {"a.spam.example", "b.spam.example", "bad.fine.example"}


def test_odd_tables(spark):
    pages = spark.createDataFrame(
        [(None, "http://a.test/x", 1), (1, "http://a.test/x", 1), (1, "http://a.test/x", 1), (2, "http://" + "long" * 9000 + "/p", 0)],
        "page_id bigint, url string, host int",
    )
    assert reputation.judge_urls(pages, F.col("host") == 0, RULES).count() == 4
    assert reputation.judge_urls(pages.limit(0), F.col("host") == 0, RULES).count() == 0


def test_poor_pages(spark):
    # Made-up pages: prose, symbols in the text, symbols in tags and scripts only, nothing to see.
    rows = ["<p>plain words in a row</p>", "<p>w### o*** r$$$ d</p>", "<style>#a{}*</style><script>a&&b||c;</script><b>plain</b> <i>words</i>", "<br>", None]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(rows)], "i int, html string")
    assert [r[0] for r in df.orderBy("i").select(reputation.is_poor_page(F.col("html"))).collect()] == [False, True, False, None, None]
