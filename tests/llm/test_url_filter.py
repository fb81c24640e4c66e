"""Hosts and links here are made up for the tests."""

from spokewise.llm import url_filter

RULES = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/")]


def judged(spark, urls, links=()):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(list(links), "source string, target string"), RULES).collect()}


def test_hosts_paths_and_longest_rules(spark):
    urls = ["https://WWW.Bad.com/en/x?q=/fr/", "http://a.bad.com/en/y#z", "http://notbad.com/en/", "http://x.com", "http://x.org?a=http://y.com/b", "no scheme", None, "a://b://c/d"]
    found = judged(spark, urls)
    assert [(r.host, r.path, r.rule) for _, r in sorted(found.items())] == [
        ("www.bad.com", "/en/x", "www.bad.com/en/"), ("a.bad.com", "/en/y", "bad.com/en/"), ("notbad.com", "/en/", "com/"), ("x.com", "", None),
        ("x.org", "", None), ("", "", None), ("", "", None), ("b:", "//c/d", None),
    ]
    assert found[1].verdict == "block" and all(r.verdict == "allow" for i, r in found.items() if i != 1)


def test_hosts_are_judged_by_their_links(spark):
    urls = ["http://good.com/a", "http://spam.bad.com/en/a", "http://friend.org/", "http://farm.org/", "http://alone.org/"]
    links = [("good.com", "friend.org")] * 3 + [("farm.org", "spam.bad.com")] * 2 + [("spam.bad.com", "farm.org")]
    found = judged(spark, urls, links)
    assert [found[i].verdict for i in range(5)] == ["allow", "block", "allow", "block", "allow"]


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [f"h{i}.org" for i in range(18)] + ["spam.bad.com"]
    found = judged(spark, ["http://h0.org/", "http://spam.bad.com/en/a"], list(zip(hosts, hosts[1:])))
    assert found[0].verdict == "block"


def test_links_are_resolved_to_hosts(spark):
    html = """<a href="/own">x</a><a HREF='//B.org/x'>y</a><a href="https://c.org?q">z</a><a href="http://a.org/self">s</a>"""
    pages = spark.createDataFrame([("http://a.org/", html), (None, html), ("http://a.org/", None)], "url string, html string")
    assert sorted(map(tuple, url_filter.page_links(pages).collect())) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_empty_table(spark):
    assert judged(spark, []) == {}
