import pytest

from cardsieve.llm.urls import RankOptions, UrlRule, host_ranks, judge_urls

RULES = [UrlRule("good.org", "/", "allow"), UrlRule("good.org", "/ads/", "block"), UrlRule("bad.net", "/", "block"),
         UrlRule("www.bad.net", "/ok", "allow")]


def link(*urls):
    return " ".join(f'<a HREF="{u}">x</a>' for u in urls)


def test_rules_and_links(spark):
    pages = [
        (1, "http://Good.org/a?x#y", link("http://friend.com/1", "/local")), (2, "https://sub.good.org/ads/1", None),
        (3, "http://bad.net/", link("https://www.good.org/")), (4, "http://www.bad.net/ok/1", ""),
        (5, "http://friend.com/x", ""), (6, "http://shady.io/x", link("http://bad.net/1", "http://BAD.net/2")),
        (7, "http://unknown.se", ""), (8, None, ""), (9, "no scheme", ""), (10, "http://notgood.org/", ""), (5, "http://friend.com/x", ""),
        (11, "x://É.good.org?q=/ads/", None), (12, "http://dark.io/x", link("//bad.net/1")),
    ]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, host string")
    out = judge_urls(rows, RULES).collect()
    assert len(out) == len(pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert got == {
        1: ("good.org", "/a", "good.org/", "allow"), 2: ("sub.good.org", "/ads/1", "good.org/ads/", "block"),
        3: ("bad.net", "/", "bad.net/", "block"), 4: ("www.bad.net", "/ok/1", "www.bad.net/ok", "allow"),
        5: ("friend.com", "/x", None, "allow"), 6: ("shady.io", "/x", None, "block"), 7: ("unknown.se", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("notgood.org", "/", None, "allow"),
        11: ("É.good.org", "", None, "allow"), 12: ("dark.io", "/x", None, "block"),
    }
    assert judge_urls(rows.limit(0), RULES).collect() == []


def test_ranks_equal_the_power_method(spark):
    links = {("a", "b"): 1.0, ("b", "c"): 3.0, ("b", "a"): 1.0, ("c", "a"): 2.0, ("d", "c"): 1.0}
    options = RankOptions(rounds=9)
    frame = spark.createDataFrame([(*k, n) for k, n in links.items()], "src string, dst string, n double")
    seeds = spark.createDataFrame([("a", 2, 0), ("c", 1, 3), ("e", 1, 0)], "host string, allowed long, blocked long")
    got = {r.host: (r.trust, r.distrust) for r in host_ranks(frame, seeds, options).collect()}
    for kind, start, edges in ((0, {"a": 0.5, "c": 0.25, "e": 0.25}, links), (1, {"c": 1.0}, {(b, a): n for (a, b), n in links.items()})):
        rank = dict(start)
        for _ in range(options.rounds):
            new = {h: 0.15 * r for h, r in start.items()}
            for (a, b), n in edges.items():
                new[b] = new.get(b, 0) + 0.85 * rank.get(a, 0) * n / sum(m for (x, _), m in edges.items() if x == a)
            rank = new
        for host, r in rank.items():
            assert got[host][kind] == pytest.approx(r)
