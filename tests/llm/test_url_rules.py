"""URL rules, compared with trying every rule on every URL. All hosts are made up for the test."""

import random

from tesoro.llm import url_rules


def plain(url, rules, otherwise="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [r for r in rules if ("." + host).endswith("." + r[0].lower()) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return (host, path, best and best[0] + best[1], best[2] if best else otherwise)


def test_every_rule_is_found(spark, monkeypatch):
    # Small parts, so that hosts and paths are swept in several.
    monkeypatch.setattr(url_rules, "PART_ROWS", 100)
    draw = random.Random(3)
    labels, steps = ["a", "b", "a-b", "B", "é", "x\U0010ffff"], ["", "/", "/a", "/a/", "/ab", "/a/b", "/é", "/\U0010ffffz"]
    host = lambda n: ".".join(draw.choices(labels, k=draw.randint(1, n)))
    rules = {(host(3).lower(), draw.choice(steps)): draw.choice(["allow", "block"]) for _ in range(40)}
    rules = [(h.upper() if draw.random() < 0.2 and h.isascii() else h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{host(5)}{draw.choice(steps)}{draw.choice(['', '/a', 'b', '?a', '#/a'])}" for _ in range(1000)] + [None, "", "a.b/a", "://", "u://?://a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: plain(url, rules) for i, url in enumerate(urls)}
