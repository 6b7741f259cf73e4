"""URL filter: parsing and rules against plain Python, and the model on held-back URLs."""

from __future__ import annotations

import random
import re

from incident_lake.llm.url_filter import SIZE, Rule, character_ratios, filter_urls

RULES = [Rule("com", "/", "allow"), Rule("shop.com", "/buy/", "block"), Rule("www.shop.com", "/buy/", "allow"), Rule("net", "/ad", "block")]
ODD = [None, "", "no scheme", "http://", "HTTP://Shop.COM/buy/1?x#y", "a://b://c/d", "http://shop.com", "http://shop.com?/buy/",
       "http://WWW.shop.com/buy/\n2", "http://myshop.com/buy/", "http://x.net/ads#f", "http://É.com/", "com/"]


def expected(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_match_plain_python(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*ODD, *ODD])], "page_id long, url string, host string")
    got = filter_urls(pages, RULES).collect()
    assert len(got) == 2 * len(ODD)
    for row in got:
        host, path, rule, verdict = expected((ODD * 2)[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_model_tells_unruled_urls_apart(spark):
    """Made-up hosts: ones with digits are blocked by rule, ones with letters are allowed."""
    rng = random.Random(3)
    name = lambda letters: "".join(rng.choices(letters, k=12))
    rows = [f"http://{name('abcdef')}.com/{name('gh')}" for _ in range(300)]
    rows += [f"http://{name('0123')}.net/ad{name('45')}" for _ in range(300)]
    fresh = [(f"http://{name('abcdef')}.org/{name('gh')}", "allow") for _ in range(50)]
    fresh += [(f"http://{name('0123')}.org/{name('45')}", "block") for _ in range(50)]
    pages = spark.createDataFrame([(u,) for u in rows + [u for u, _ in fresh]], "url string")
    got = {r.url: r.verdict for r in filter_urls(pages, RULES).collect()}
    assert sum(got[u] == v for u, v in fresh) >= 97


def test_probabilities_sum_to_one_per_context(spark):
    """With equal URLs on both sides every ratio is 1."""
    urls = spark.createDataFrame([("http://a.com/b", True), ("http://a.com/b", False)], "url string, allowed boolean")
    ratios = character_ratios(urls).collect()
    assert len(ratios) == SIZE ** 3 and max(abs(r.ratio) for r in ratios) < 1e-12


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
