"""Decide which pages to keep by URL rules that also reach aliases.

Rules name a host, with all its subdomains, and the start of a path; the longest fitting one
decides. Redirects and canonical links join URLs into groups of aliases. A page without a rule is
blocked when its group holds a blocked URL and no allowed one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import staged


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased host; empty for null and for URLs without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The query with its question mark; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    The rules become one expression, so this is for lists of up to a few thousand.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        inside = (host == rule.host) | host.endswith("." + rule.host)
        fits.append(F.when(inside & path.startswith(rule.path), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def node(host: Column, path: Column, query: Column) -> Column:
    """One number for all ways to write an address: scheme, fragment and leading ``www.`` don't count.

    The query does, as one path can redirect to a different page for each.
    """
    return F.when(host != "", F.xxhash64(F.regexp_replace(host, r"^www\.", ""), path, query))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    start = F.array().cast("array<string>")
    step = lambda done, part: (
        F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part)))
    )
    # A dot segment at the end names a folder.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(F.aggregate(parts, start, step), "/")).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page at ``url`` leads to."""
    scheme, origin = F.regexp_extract(url, "^([^:]*:)", 1), F.regexp_extract(url, "^([^:]*://[^/?#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    beside = F.concat(F.when(folder == "", "/").otherwise(folder), path)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("#"), url)
        .when(path == "", F.concat(origin, path_of(url), rest))
        .otherwise(F.concat(origin, without_dots(F.when(path.startswith("/"), path).otherwise(beside)), rest))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of canonical links and immediate redirects in the pages' markup."""
    value = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
    canonical = F.regexp_extract("html", r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*\burl" + value, 1)
    found = pages.filter("html ilike '%canonical%' or html ilike '%http-equiv%'")
    targets = F.explode(F.array(F.regexp_extract(canonical, r"(?is)\bhref" + value, 1), refresh))
    found = found.select("url", targets.alias("target")).filter("target <> ''")
    return found.select("url", resolved(F.replace("target", F.lit("&amp;"), F.lit("&")), F.col("url")).alias("target"))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``redirects`` (``url``, ``target``) adds to the links that the pages declare themselves. Null
    URLs have an empty host and path, fit no rule and have no aliases, and so are allowed.
    Columns already named like the added ones are replaced.
    """
    links = declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    ends = {c: (host_of(F.col(c)), path_of(F.col(c)), query_of(F.col(c))) for c in ("url", "target")}
    joined = staged(links.select(node(*ends["url"]).alias("a"), node(*ends["target"]).alias("b")), "url-links")
    groups = staged(connected_components(joined), "aliases")

    # Targets count even where no page of theirs was fetched.
    named = links.select(F.explode(F.array("url", "target")).alias("url"))
    named = named.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), query_of(F.col("url")).alias("query")).distinct()
    decided = named.select(node(F.col("host"), F.col("path"), F.col("query")).alias("id"), fitting_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
    decisions = decided.join(groups, "id").groupBy("component").agg(
        (F.bool_or(F.col("verdict") == "block") & ~F.coalesce(F.bool_or(F.col("verdict") == "allow"), F.lit(False))).alias("__blocked")
    )
    aliases = staged(groups.join(decisions.filter("__blocked"), "component").select(F.col("id").alias("__node"), "__blocked"), "blocked-aliases")

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    out = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    out = out.withColumn("__fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("__node", node(F.col("host"), F.col("path"), query_of(F.col("url"))))
    out = out.join(aliases, "__node", "left")
    inherited = F.when(F.col("__blocked"), "block").otherwise("allow")
    return out.select(*kept, "host", "path", F.col("__fit.rule").alias("rule"), F.coalesce("__fit.verdict", inherited).alias("verdict"))


def verdicts_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the fetched pages to keep."""
    found = judge(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"), RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")
