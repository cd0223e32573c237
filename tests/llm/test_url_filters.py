"""Url rules against a direct match, and trust over the links of invented hosts."""

from __future__ import annotations

import random

import pytest

from collocate.llm.url_filters import host_edges, judge_pages, spread_trust, with_address

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("bad.org", "", "block")]


def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def direct(url):
    """Host, path, rule and verdict of a url by the rules alone."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut], rest[cut:max(cut, end)]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_a_direct_search(spark):
    rng = random.Random(2)
    hosts = ["shop.com", "WWW.shop.com", "a.www.shop.com", "myshop.com", "x.net", "net", "com", "", "É.net", "bad.org"]
    urls = [None, "", "no scheme", "://", "a\nb://x.net/es/1", "http://x.net?q=/es/", "http://a://b/c", "http://x.net//es/"]
    urls += [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?x=1", "/es/#t", "/EN/")]
    rows = [(i, u, None, "x") for i, u in enumerate(urls)] + [(3, urls[3], None, "x")] * 2
    rng.shuffle(rows)
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host string"), rules(spark)).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        host, path, rule, verdict = direct(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trust_and_distrust_spread_over_links(spark):
    link = lambda *hosts: "".join(f"<p><a class=x HREF='https://{h}/a'>t</a>" for h in hosts)
    pages = [(1, "http://bad.org/1", None), (2, "http://farm.info/1", link("BAD.org")), (3, "http://good.com/1", link("friend.info")),
             (4, "http://friend.info/1", link("bad.org", "good.com")), (5, "http://lone.info/1", '<a href="/x">'),
             (6, "http://m.lone.info/1", "<a <a <a"), (7, "http://x.net/es/1", ""), (8, "http://x.net/es/2", ""), (9, "http://x.net/en/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdict = {r.page_id: r.verdict for r in judge_pages(table, rules(spark), threshold=0.4).collect()}
    assert verdict == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "block", 9: "block"}
    addressed = with_address(table)
    edges = host_edges(addressed, addressed.select("host").distinct())
    assert {tuple(r) for r in edges.collect()} == {
        ("farm.info", "bad.org"), ("good.com", "friend.info"), ("friend.info", "bad.org"), ("friend.info", "good.com"),
        ("m.lone.info", "lone.info")}


def test_scores_match_direct_iteration(spark):
    rng = random.Random(5)
    names = [f"h{i}" for i in range(30)]
    edges = sorted({(a, b) for a, b in ((rng.choice(names), rng.choice(names[:12])) for _ in range(90)) if a != b})
    seeds = {n: (rng.random(), rng.random()) if i % 4 == 0 else (0.0, 0.0) for i, n in enumerate(names)}
    got = {r.host: (r.trust, r.distrust) for r in spread_trust(
        spark.createDataFrame([(n, *s) for n, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame(edges, "source string, target string")).collect()}
    out = {n: sum(a == n for a, _ in edges) for n in names}
    into = {n: sum(b == n for _, b in edges) for n in names}
    want = dict(seeds)
    for _ in range(200):
        want = {n: (seeds[n][0] + 0.85 * sum(want[a][0] / out[a] for a, b in edges if b == n),
                    seeds[n][1] + 0.85 * sum(want[b][1] / into[b] for a, b in edges if a == n)) for n in names}
    for n in names:
        assert got.get(n, (0, 0)) == pytest.approx(want[n], abs=0.05)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_pages(none, rules(spark)).count() == 0
    assert judge_pages(none, rules(spark).where("false")).count() == 0
