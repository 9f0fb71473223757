import collections
import itertools
import random

from pyspark.sql import functions as F

from claimspark.llm import url_filter as u


def test_fixed_and_mined_rules(spark):
    urls = {
        1: ("https://Example.com/en/x?q=1", "example.com", "/en/x", "example.com/en/", "block"), 2: ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("http://a.www.example.com/en/z#f", "a.www.example.com", "/en/z", "www.example.com/en/", "allow"), 4: ("x://b.net/es/1", "b.net", "/es/1", "net/es/", "block"),
        5: ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"), 6: (None, "", "", None, "allow"), 7: ("example.com/en/", "", "", None, "allow"),
        8: ("http://com", "com", "", None, "allow"), 9: ("http://q.org/casino/77", "q.org", "/casino/77", None, "block"), 10: ("http://q.org/news/5", "q.org", "/news/5", None, "allow"),
    }
    labelled = [(f"http://h{i}.org/{'casino' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(300)]
    rules = u.mine_rules(spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, bad boolean"))
    pages = spark.createDataFrame([(i, v[0], "taken") for i, v in urls.items()], "page_id long, url string, host string")
    rows = u.judge_urls(pages, rules).collect()
    assert {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_without_labels_nothing_is_mined(spark):
    rules = u.mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    pages = spark.createDataFrame([(1, "http://q.org/casino")], "page_id long, url string")
    assert [r.verdict for r in u.judge_urls(pages, rules).collect()] == ["allow"]
    assert u.judge_urls(pages.limit(0), rules).count() == 0


def test_one_large_site_does_not_displace_block_rules(spark):
    site = "http://a.b.good.org/" + "/".join(f"part{chr(97 + i)}" for i in range(7))
    urls = [(f"{site}/{i}", False) if i % 3 == 0 else (f"http://h{i}.org/{'casino' if i % 3 == 1 else 'news'}/{i}", i % 3 == 1 and i % 25 > 0) for i in range(3000)]
    rules = u.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    pages = spark.createDataFrame([("http://q.org/casino/7",), (f"{site}/5",), ("http://q.org/news/1",), (None,), ("http://q.org/casino/7",)], "url string")
    for most in (u.MAX_BROADCAST_RULES, 0):
        judged = sorted((r.url or "", r.verdict) for r in u.judge_urls(pages, rules, most).collect())
        assert judged == [("", "allow"), (f"{site}/5", "allow"), ("http://q.org/casino/7", "block"), ("http://q.org/casino/7", "block"), ("http://q.org/news/1", "allow")]


def test_mined_rules_are_those_of_an_exhaustive_count(spark):
    draw = random.Random(3)
    words = ["casino", "news", "shop", "blog"]
    urls = []
    for i in range(400):
        path = [w for w in words if draw.random() < 0.4]
        # 'cheap' and 'pills' always come together.
        path += ["cheap", "pills"] if draw.random() < 0.2 else []
        urls.append((f"x://{draw.choice('ab')}/{'/'.join(path)}", "pills" in path or "casino" in path and "shop" in path or draw.random() < 0.02))
    pages = spark.createDataFrame(urls, "url string, bad boolean")
    counts = collections.defaultdict(collections.Counter)
    for tokens, bad in pages.select(u.url_tokens(F.col("url")), "bad").collect():
        for size in range(1, len(tokens) + 1):
            for chosen in itertools.combinations(sorted(tokens), size):
                counts[chosen]["block" if bad else "allow"] += 1
    for least, at_least in ((0.9, 3), (0.55, 10)):
        rules = {(t, v): n / c.total() for t, c in counts.items() for v, n in c.items() if n >= 20 and n / c.total() >= least}
        beaten = lambda t, v: any(rules.get((s, v), 0) >= rules[t, v] for s in itertools.combinations(t, len(t) - 1))
        want = {(t, v, round(c, 9)) for (t, v), c in rules.items() if not beaten(t, v)}
        got = [(tuple(r.tokens), r.verdict, round(r.confidence, 9)) for r in u.mine_rules(pages, min_confidence=least).collect()]
        assert len(got) == len(want) >= at_least and set(got) == want and (("p:pills",), "block", 1.0) in want


def test_a_site_whose_urls_share_many_tokens_is_mined(spark):
    site = "http://big.org/" + "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [(f"{site}/{i}", True) if i % 3 == 0 else (f"http://h{i}.org/news/{i}", False) for i in range(900)]
    rules = u.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    pages = spark.createDataFrame([(f"{site}/5",), ("http://other.org/partca",), ("http://q.org/news/1",)], "url string")
    assert {r.url: r.verdict for r in u.judge_urls(pages, rules).collect()} == {f"{site}/5": "block", "http://other.org/partca": "block", "http://q.org/news/1": "allow"}
