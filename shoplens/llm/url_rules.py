"""Judging URLs by rules on hosts and path prefixes.

Each distinct host and path is expanded into the expressions that a rule on it
could have: every suffix of the host at a dot, joined with every prefix of the
path that is as long as some rule's path. Expressions meet the rules in an
equi-join on the first characters of their digests; full digests then confirm
the match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import free_name

RULES_SCHEMA = "host string, path string, verdict string"

#: Hex characters of a digest that the join compares first.
SHORT_HASH = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the path starts with the rule's, character by character.
    Among fitting rules the longest text wins (then the longer host, then
    ``block``). Rows that no rule fits, null URLs included, have a null rule
    and the verdict ``default``. Columns of the same names are replaced.
    """
    host, path = split_url(F.col(url))
    split = (pages.drop("host", "path", "rule", "verdict")
             .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))}))
    digest = F.sha2(F.concat_ws("\n", "host_part", "path_part"), 256)
    rules = (rules.where("host != '' and path is not null")
             .select(F.lower("host").alias("host_part"), F.col("path").alias("path_part"), "verdict")
             .groupBy("host_part", "path_part").agg(F.max("verdict").alias("verdict"))
             .withColumns({"digest": digest, "short": F.substring(digest, 1, SHORT_HASH)}))
    # The distinct lengths of the rules' paths: no more than the longest path has characters.
    lengths = rules.agg(F.collect_set(F.length("path_part"))).scalar()
    # No suffix with more labels than the longest rule host can meet a rule.
    most = rules.agg(F.coalesce(F.max(F.size(F.split("host_part", r"\."))), F.lit(1))).scalar()
    last = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    suffixes = F.transform(F.sequence(F.lit(1), F.least("most", F.size(F.split("host", r"\.")))), last)
    expressions = (
        split.select("host", "path").where("host != ''").distinct()
        .withColumns({"lengths": lengths, "most": most})
        .select("host", "path", F.explode(suffixes).alias("host_part"), "lengths")
        .select("host", "path", "host_part",
                F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n"))
        .select("host", "path", "host_part", F.expr("substring(path, 1, n)").alias("path_part"))
        .select("host", "path", digest.alias("full"))
        .withColumn("short", F.substring("full", 1, SHORT_HASH)))
    text = F.concat("host_part", "path_part")
    best = (expressions.join(rules, "short").where("full = digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(text).alias("size"), F.length("host_part").alias("host_size"),
                                F.col("verdict"), text.alias("rule"))).alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"),
                    F.col("best.verdict").alias("verdict")))
    return (split.join(best, ["host", "path"], "left")
            .select(*[c for c in split.columns if c not in ("host", "path")], "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))
