"""URL filter: block and allow rules that also reach the aliases of a page.

A rule names a host and the start of a path; it fits the host and its subdomains,
and the longest fitting rule decides.  Pages that no rule names take the decision of
their aliases: canonical links and redirects declared in pages are the edges of a
graph, and a decision spreads over its connected components.  Inside a component an
explicit allow wins over any block.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicast.llm.components import connected_components
from lexicast.sources.tables import read_table

#: (verdict, host, start of the path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?\burl\s*=\s*([^\"'\s>]+)")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_identity(url: Column) -> Column:
    """Host, path and query: one name for a page, whatever its scheme and fragment; null without ``://``."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.when(url.contains("://"), F.concat(url_host(url), path, query))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict); null if none does."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between page identities: the canonical link and the redirect of each page.

    Targets may be absolute, start with ``//`` or ``/``, or be relative to the
    page's folder.
    """
    url = F.col("url")
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.where(url.contains("://")).select("url", F.explode(F.filter(targets, lambda t: t != "")).alias("target"))
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    root = F.concat(F.lit("http://"), url_host(url))
    whole = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.startswith("/"), F.concat(root, target))
             .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), target)))
    return found.select(url_identity(url).alias("a"), url_identity(whole).alias("b"))


def alias_verdicts(aliases: DataFrame, rules=RULES) -> DataFrame:
    """(identity, alias_verdict) for the pages of ``aliases`` whose component holds a ruled page."""
    nodes = connected_components(aliases)
    host, path = F.substring_index("node", "/", 1), F.regexp_extract("node", r"(?s)^[^/]*([^?]*)", 1)
    ruled = (nodes.select("component", fitting_rule(host, path, rules)["verdict"].alias("verdict")).dropna()
             .groupBy("component").agg(F.min("verdict").alias("alias_verdict")))  # allow sorts before block
    return nodes.join(ruled, "component").select(F.col("node").alias("identity"), "alias_verdict")


def judge_urls(pages: DataFrame, aliases: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``aliases`` has edges (a, b) between page identities (see ``url_identity``).
    The verdict is that of the page's own rule, else of its aliases, else allow.
    Null urls and urls without ``://`` have an empty host and path and are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), url_identity(F.col("url")).alias("identity"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("own.verdict", "alias_verdict", F.lit("allow"))
    return (judged.join(alias_verdicts(aliases, rules), "identity", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict")))


def page_verdicts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Allow or block for every crawled page, aliases included."""
    pages = read_table(spark, dataset_dir, "pages")
    return judge_urls(pages, declared_aliases(pages))
