"""URL rules against a plain version, and trust and distrust on a small link graph (all made up for the tests)."""

import re

from reelmerge.llm.url_filter import Rule, judge_pages, propagate

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max((len(r.host + r.path), r.host + r.path, r.verdict) for r in fits)[1:] if fits else None


def _page(page_id, url, *links):
    return page_id, url, "".join(f'<a class="x" href="{link}">l</a>' for link in links), "clash"


def test_rules_and_link_graph(spark):
    rows = [_page(1, "http://Good.ORG/a"), _page(2, "https://x.example.org/es/1?q#f"), _page(3, "http://example.org"),
            _page(4, None), _page(5, "no scheme/de/"), _page(6, "a://b.com/fr/x://y"), _page(7, "http://org.net/fr/"),
            _page(10, "http://good.org/b", "http://friend.net/x", "/local", "//friend.net/"),
            _page(11, "http://friend.net/y"), _page(12, "http://farm.net/", "http://bad.com/de/1", "http://bad.com/"),
            _page(13, "http://bad.com/de/2"), _page(14, "http://bad.com/en/3"), _page(None, "http://bad.com/fr/?x"),
            (15, "http://farm.net/z", None, "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in judge_pages(pages, RULES).collect()}
    assert len(got) == len(rows)
    for page_id, url, *_ in rows:
        host, path, rule = plain_rule(url)
        row = got[page_id]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule[0])
        if rule:
            assert row["verdict"] == rule[1]
    assert [got[i]["verdict"] for i in (11, 12, 15, 7, 4)] == ["allow", "block", "block", "allow", "allow"]
    assert judge_pages(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in judge_pages(pages, []).collect()} == {"allow"}


def test_small_ranks_travel_to_the_end_of_a_long_chain(spark):
    seeds = spark.createDataFrame([("large", 10**7), ("h0", 1)], "host string, weight long")
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(22)], "source string, target string, links long")
    ranks = {r["host"]: r["rank"] for r in propagate(seeds, edges).collect()}
    assert ranks.keys() == {"large", *(f"h{i}" for i in range(23))}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert all(abs(ranks[f"h{i + 1}"] / ranks[f"h{i}"] - 0.85) < 1e-9 for i in range(22))
