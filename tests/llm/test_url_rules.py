"""URL rules against trying every rule on every address.  Hosts and rules are made up for the tests."""

import random
import re

from shiftframe.llm.url_rules import judge

RULES = "host string, path string, action string"


def parsed(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return "".join(c.lower() if c < "\x80" else c for c in host), path


def judged(url, rules):
    host, path = parsed(url)
    fitting = [(len(h + p), len(h), h + p, a) for h, p, a in rules
               if None not in (h, p, a) and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_equals_trying_all_rules(spark):
    rng = random.Random(2)
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "xexample.org", "com", "Éa.com", "", "org.", "a..org"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12", "/é", "//", "/z" * 300]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(40)]
    rules += rules[:5] + [(None, "/", "block"), ("org", None, "block"), ("org", "/", None)]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts + ['EXAMPLE.org', 'w.com:80', 'u@org'])}{rng.choice(paths)}"
            f"{rng.choice(['', 'x', '/1', '?q=://org/', '#/en'])}" for _ in range(600)]
    urls += [None, "", "org/en", "://", "a://b://org/", "x\ny://org/\n/é", "http://org/" + "y" * 50_000] + ["http://org/en/1"] * 200
    pages = spark.createDataFrame([(i % 90, u, "r", i) for i, u in enumerate(urls)], "page_id long, url string, rule string, part int")
    for together in (5, 2048):
        got = judge(pages.repartition(3), spark.createDataFrame(rules, RULES), keep=["page_id", "part"], urls_per_sweep=together)
        assert sorted((r.part, r.page_id, r.host, r.path, r.rule, r.verdict) for r in got.collect()) == [
            (i, i % 90, *judged(u, rules)) for i, u in enumerate(urls)]


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in judge(pages, none, default="block").collect()] == [(1, "a.org", "/x", None, "block")]
    assert judge(pages.limit(0), none).collect() == []
