import re

from gridsurge.llm.queries import URL_RULES, page_verdicts
from gridsurge.llm.url_filter import judge_urls, page_links


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.lower(), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def rule_of(url):
    host, path = parts(url)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


def test_stored_pages(spark, data_root):
    for scale in ("sf0.01", "odd"):
        urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data_root}/{scale}/pages.parquet").collect()}
        rows = page_verdicts(spark, f"{data_root}/{scale}").collect()
        assert len(rows) == len(urls)
        for r in rows:
            rule = rule_of(urls[r["page_id"]])
            assert (r["host"], r["path"]) == parts(urls[r["page_id"]])
            assert (r["rule"], r["verdict"]) == ((rule.name, rule.verdict) if rule else (None, "allow"))


def test_relative_targets(spark):
    # Made-up pages.
    refresh = "<meta http-equiv=refresh content='0; url=%s'>"
    wanted = {"moved.html": "http://a.com/de/x/moved.html", "../en/a?b=../c": "http://a.com/de/en/a?b=../c", "./": "http://a.com/de/x/",
              "../../../..": "http://a.com/", "/q/./r/../s": "http://a.com/q/s", "?p=2": "http://a.com/de/x/1?p=2",
              "//b.com/y": "http://b.com/y", "https://c.com/z": "https://c.com/z"}
    frame = spark.createDataFrame([("http://a.com/de/x/1?o=/k/", refresh % t) for t in wanted] + [("http://h.com", refresh % "k")], "url string, html string")
    assert sorted(r["target"] for r in page_links(frame).collect()) == sorted([*wanted.values(), "http://h.com/k"])
    chain = [(1, "http://a.com/old/1", refresh % "../2"), (2, "http://a.com/2", refresh % "http://bad.net/y")]
    frame = spark.createDataFrame(chain, "page_id long, url string, html string")
    assert {r["verdict"] for r in judge_urls(frame, page_links(frame), URL_RULES).collect()} == {"block"}


def test_aliases(spark):
    # Made-up pages: chains of redirects and canonical links to ruled addresses.
    canonical = '<head><LINK href="%s" rel="canonical"></head>'
    refresh = "<meta http-equiv=refresh content='0; url=%s'>"
    pages = [
        (1, "http://a.com/1", canonical % "HTTP://b.com/x", "block"),
        (2, "http://b.com/x#top", refresh % "http://bad.NET/y", "block"),
        (3, "http://bad.net/y", None, "block"),
        (4, "http://a.com/2", canonical % "http://example.net/en/1", "allow"),
        (5, "http://a.com/3", refresh % "http://a.com/4", "allow"),
        (6, "http://a.com/4", canonical % "http://bad.net/z", "allow"),
        (7, "http://c.org/fr/1", refresh % "http://a.com/4", "allow"),
        (8, "http://bad.net/z", None, "block"),
        (9, "http://a.com/5", canonical % "/1", "block"),
        (10, None, canonical % "http://bad.net/z", "allow"),
        (10, "no scheme", None, "allow"),
        (11, "http://a.com/1", None, "block"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    rows = judge_urls(frame, page_links(frame), URL_RULES).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in rows) == sorted((p[0], p[3]) for p in pages)
    assert judge_urls(frame.limit(0), page_links(frame.limit(0)), URL_RULES).count() == 0
