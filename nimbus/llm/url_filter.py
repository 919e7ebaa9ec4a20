"""URL rules that also hold for aliases.

Redirects and canonical links connect the addresses of one page.  Connected
components over these links carry a rule's decision from one address to all
others; within a component an allowed address outweighs blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.graph import connected_components
from nimbus.llm.tables import stored

#: (decision, host, path) of each rule; a host stands for all of its subdomains.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*\burl\s*=\s*([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The node of a url: host and the rest without the fragment, whatever the scheme; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), rest))


def rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def resolved(target: Column, base: Column) -> Column:
    """The full url of a link ``target`` on the page ``base``; null if it leads to no web address."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    own, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(base), r"(?s)^/(.*/)?", 1))
    full = F.when(own == "", path(base)).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    # A last "." or ".." names a folder, so a slash follows it.
    parts = F.split(F.regexp_replace(full, r"(/\.\.?)$", "$1/"), "/", -1)
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.lit(1), F.size(done) - 1))
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, p: F.when(p == "..", up(done)).when(p == ".", done).otherwise(F.array_append(done, p)))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | (site == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "(?s)^(.*?:)//", 1), target))
        .otherwise(F.concat(site, F.array_join(walked, "/"), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links (from_url, to_url) that pages declare: canonical addresses and immediate redirects."""
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    declared = pages.select(F.col("url").alias("from_url"), F.explode(targets).alias("target")).where("target != ''")
    return declared.select("from_url", resolved(F.col("target"), F.col("from_url")).alias("to_url")).where("to_url IS NOT NULL")


def url_verdicts(pages: DataFrame, redirects: DataFrame | None = None, rules=RULES) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url, html).

    ``redirects`` adds known links (from_url, to_url).  Returns page_id, host,
    path, rule and verdict, one row per input row: the fitting rule's verdict,
    else ``allow`` if any alias is allowed by a rule, else ``block`` if any is
    blocked, else ``allow``.  Null or malformed urls have an empty host and
    path, no aliases, and are allowed; repeated rows are judged alike.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    known = stored(links.distinct(), "url-links")
    of = connected_components(known.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    ends = known.select(F.explode(F.array("from_url", "to_url")).alias("url")).select(
        address(F.col("url")).alias("node"), rule(host(F.col("url")), path(F.col("url")), rules)["verdict"].alias("verdict")
    )
    # "allow" sorts before "block", so the smallest verdict is the one that counts.
    decided = stored(ends.where("verdict IS NOT NULL").join(of, "node").groupBy("component").agg(F.min("verdict").alias("alias_verdict")), "alias-verdicts")
    aliases = stored(of.join(decided, "component").select("node", "alias_verdict"), "aliases")
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    found = judged.withColumn("r", rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    return found.select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
