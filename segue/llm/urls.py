"""Block and allow decisions for pages, carried over to their aliases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.components import connected_components
from segue.llm.tables import stored

TAG = r"(?i)<(?:link|meta)\b[^>]*>"
CANONICAL = r"(?i)\srel\s*=\s*[\"']?canonical\b"
HREF = r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?i)\shttp-equiv\s*=\s*[\"']?refresh\b"
REFRESH_URL = r"(?i)\bcontent\s*=\s*(?:\"[^\">]*?|'[^'>]*?|)url\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """A decision for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What is between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(site: Column, where: Column, rules: list[Rule]) -> Column:
    """(name, verdict) of the longest rule that fits, or null.

    The rules are part of the expression: a policy list of up to some hundred, not a table.
    """
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((site == rule.host) | site.endswith(f".{rule.host}")) & where.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def without_dots(where: Column) -> Column:
    """A path, from behind its first slash, with the segments . and .. resolved."""
    parts = F.split(F.regexp_replace(where, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done)
                       .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .otherwise(F.concat(done, F.array(part))))
    return F.when(where.rlike(r"(^|/)\.\.?(/|$)"), F.array_join(kept, "/")).otherwise(where)


def address(url: Column) -> Column:
    """A url without its scheme, fragment and dot segments, with the host in lower case: pages that share it are one."""
    where = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*/?([^?#]*)", 1)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host(url), F.lit("/"), without_dots(where), query))


def alias_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(a, b): addresses that a redirect or a canonical link declares to be the same page."""
    url = F.col(url_col)
    site = F.concat(F.lit("http://"), host(url))
    folder = F.concat(site, F.lit("/"), F.regexp_extract(path(url), "(?s)^/?(.*/)?", 1))
    page = F.concat(site, path(url))
    tags = pages.where(url.contains("://")).select(
        address(url).alias("a"), site.alias("site"), folder.alias("folder"), page.alias("page"),
        F.explode(F.regexp_extract_all(html_col, F.lit(TAG), F.lit(0))).alias("tag"))
    link = (F.when(F.col("tag").rlike(CANONICAL), F.regexp_extract("tag", HREF, 1))
            .when(F.col("tag").rlike(REFRESH), F.regexp_extract("tag", REFRESH_URL, 1)))
    found = tags.select("a", "site", "folder", "page", F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link")).where("link <> '' and link not like '#%'")
    start = (F.when(F.col("link").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), "").when(F.col("link").startswith("//"), "http:")
             .when(F.col("link").startswith("/"), F.col("site")).when(F.col("link").startswith("?"), F.col("page"))
             .otherwise(F.col("folder")))
    whole = found.select("a", F.concat(start, "link").alias("link"))
    return whole.select("a", address(F.col("link")).alias("b")).dropna()


def judge(pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with ``host``, ``path``, ``rule`` and ``verdict``.

    A page that a rule fits has that rule's verdict.  Others have the verdict of their aliases:
    all addresses connected by redirects and canonical links, also those that were not fetched.
    An alias that is allowed by a rule allows them, else a blocked one blocks them.  What has no
    such alias is allowed, as are null urls.  Columns of the input with these names are replaced.
    """
    groups = stored(connected_components(alias_edges(pages, url_col, html_col)), "aliases")
    url = F.concat(F.lit("http://"), F.col("node"))
    ruled = groups.withColumn("own", matching_rule(host(url), path(url), rules))
    decided = ruled.groupBy("component").agg(
        F.bool_or(F.col("own.verdict") == "allow").alias("allowed"), F.bool_or(F.col("own.verdict") == "block").alias("blocked"))
    blocked = (decided.where("blocked and not coalesce(allowed, false)").join(groups, "component")
               .select(F.col("node").alias("address"), F.lit("block").alias("inherited")))
    made = ("host", "path", "rule", "verdict", "address", "own", "inherited")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (*made, html_col)]
    judged = pages.select(*kept, host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"), address(F.col(url_col)).alias("address"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(blocked, "address", "left")
    return judged.select(*kept, "host", "path", F.col("own.rule").alias("rule"),
                         F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"))
