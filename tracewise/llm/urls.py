"""URL filter whose decisions follow redirects.

Rules name a host, with all its subdomains, and the start of a path; the
longest that fits decides.  A page under no rule may still be another name
of one that is: pages declare a canonical address or refresh to another one.
These links are edges between addresses, and their connected components are
sets of aliases.  A page without a rule is blocked if an alias of it is
blocked and none is explicitly allowed.

Addresses are compared without scheme and fragment.  Defined results: a URL
that is NULL or has no ``://`` has an empty host and path and is allowed;
repeated rows get one result each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import staged
from tracewise.operators.components import connected_components

RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def address_of(url: Column) -> Column:
    """Host, path and query of a URL; empty if it has no host."""
    return F.concat(host_of(url), path_of(url), F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 3))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as (verdict, rule), or NULL."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")))
            for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def _absolute(link: Column, url: Column) -> Column:
    """A link found on a page, with the scheme and host that it leaves out."""
    return (F.when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(F.lit("http://"), host_of(url), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """``(url, other)``: canonical and refresh links of the pages."""
    links = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.where(F.col("url").contains("://") & F.col("html").isNotNull()).select("url", F.explode(links).alias("link"))
    return found.select("url", _absolute(F.col("link"), F.col("url")).alias("other")).dropna()


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page."""
    links = staged(alias_links(pages), "alias-links")
    aliases = connected_components(links.select(address_of(F.col("url")).alias("src"),
                                                address_of(F.col("other")).alias("dst")))
    ends = links.select("url").unionByName(links.select(F.col("other").alias("url"))).distinct()
    ruled = ends.select(address_of(F.col("url")).alias("node"),
                        rule_for(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("said"))
    # "allow" comes before "block", so the smallest decision is the one that counts.
    decided = (ruled.where("said is not null").join(aliases, "node").groupBy("label").agg(F.min("said").alias("said")))
    by_address = aliases.join(decided, "label").select("node", "said")
    judged = pages.select("page_id", address_of(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"))
    own = rule_for(F.col("host"), F.col("path"), rules)
    return (judged.join(by_address, "node", "left").withColumn("own", own)
            .select("page_id", "host", "path", "own.rule",
                    F.coalesce("own.verdict", "said", F.lit("allow")).alias("verdict")))
