"""Allow and block rules for URLs, matched by joins on hashed expressions.

A rule names a host and a path prefix.  Every URL is expanded into the
expressions that could match it: each suffix of its host with as many labels as
some rule's host, joined with each prefix of its path as long as some rule's
path.  Expressions and rules
meet on the first four bytes of their digest; the full digest then confirms
the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "action string, host string, path string"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``action``, ``host`` and ``path``; rules with a
    null in any of them are ignored.  A rule fits its host and all its
    subdomains when the URL's path starts with the rule's path.  The longest
    rule (host and path together) wins; of equal rules, a block wins.  URLs no
    rule fits, null URLs and URLs without ``://`` get a null rule and the
    default verdict.  Repeated rows stay, and each distinct URL is judged
    once.  Columns of ``pages`` named like the four results are replaced.
    """
    known = (
        rules.dropna(subset=["action", "host", "path"])
        .select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "action")
        .withColumn("full", _digest(F.col("rule_host"), F.col("rule_path")))
        .withColumn("short", F.substring("full", 1, 8))
    )
    # One row: the distinct lengths of rule hosts, in labels, and of rule paths, in characters.
    lengths = known.agg(F.collect_set(F.size(_labels(F.col("rule_host")))).alias("depths"),
                        F.collect_set(F.length("rule_path")).alias("lengths"))
    urls = pages.select(F.col(url_col).alias("url")).filter(F.col("url").contains("://")).distinct()
    split = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    expressions = (
        split.join(F.broadcast(lengths))
        .withColumn("labels", _labels(F.col("host")))
        .withColumn("depth", F.explode(F.filter("depths", lambda n: n <= F.size("labels"))))
        .withColumn("suffix", F.array_join(F.slice("labels", -F.col("depth"), F.col("depth")), "."))
        .withColumn("length", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
        .select("url", _digest(F.col("suffix"), F.expr("substring(path, 1, length)")).alias("digest"))
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        (F.col("action") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("action").alias("verdict"),
    )
    best = (
        expressions.join(known, F.substring("digest", 1, 8) == F.col("short"))
        .filter(F.col("digest") == F.col("full"))
        .groupBy("url")
        .agg(F.max(rank).alias("best"))
        .select(F.col("url").alias("judged_url"), "best")
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(f"page.{url_col}")
    return pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page")).join(
        best, url == F.col("judged_url"), "left"
    ).select(
        *[F.col(f"page.`{c}`") for c in kept],
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
