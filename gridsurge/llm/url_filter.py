"""Block and allow decisions on URLs, carried over to their aliases.

A page can be reached by several addresses: one redirects to another, or names another
as its canonical address. Addresses connected in this way are equivalent. A URL that a
rule covers keeps that rule's verdict. Any other URL takes the verdict of its aliases:
blocked if a rule blocks one of them, unless a rule explicitly allows one. A URL
that no rule reaches in either way is allowed.

Equivalence classes are connected components over all links of the corpus. Everything
runs on built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsurge.operators.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _address(url: Column) -> Column:
    """A URL without its fragment and with its host in lower case: what aliases are compared by."""
    scheme = _lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(scheme, F.lit("://"), url_host(url), rest))


def _without_dots(path: Column) -> Column:
    """A path that begins with a slash, with its ``.`` and ``..`` segments resolved."""
    parts = F.split(path, "/")
    whole = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    return F.array_join(F.aggregate(
        F.slice(whole, 2, F.size(whole)), F.array(F.lit("")),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))), "/")


def _completed(target: Column, url: Column) -> Column:
    """The full address of a link target that stands on the page ``url``."""
    scheme, path = F.regexp_extract(url, r"(?s)^(.*?)://", 1), url_path(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*\z", ""))
    whole = (F.when(target.startswith("/"), target).when(target.startswith("?"), F.concat(path, target))
             .otherwise(F.concat(folder, target)))
    own = F.concat(_without_dots(F.regexp_extract(whole, r"(?s)^[^?#]*", 0)), F.regexp_extract(whole, r"(?s)^[^?#]*(.*)", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | ~F.contains(url, F.lit("://")), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("#"), url)
            .otherwise(F.concat(scheme, F.lit("://"), url_host(url), own)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links (``url``, ``target``) that pages state in their HTML.

    Relative targets are completed from the page's own address.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    links = (pages.where(F.col("url").isNotNull() & F.col("html").rlike(r"(?i)\bcanonical\b|\brefresh\b"))
             .select("url", F.explode(F.array(canonical, refresh)).alias("target")).where("target <> ''"))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return links.select("url", _completed(target, F.col("url")).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Verdict on the ``url`` of every page (``page_id``, ``url``), one row per input row.

    ``links`` has ``url`` and ``target``. Returns ``page_id``, ``host``, ``path``, ``rule``
    (the one that fits the URL itself, else null) and ``verdict`` (allow or block). A null
    URL has no host and no aliases. Other columns are ignored.
    """
    aliases = connected_components(links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")), "a", "b")
    ruled = aliases.withColumn("own", fitting_rule(url_host(F.col("node")), url_path(F.col("node")), rules)[1])
    shared = ruled.groupBy("component").agg(
        F.when(F.bool_or(F.col("own") == "allow"), "allow").when(F.bool_or(F.col("own") == "block"), "block").alias("shared"))
    decided = aliases.join(shared.where("shared is not null"), "component").select("node", "shared")

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("node"))
              .withColumns({"rule": name, "own": verdict}))
    return judged.join(decided, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))
