"""URL filter: fixed host and path rules, and association rules mined for what they leave open.

URLs that a fixed rule decides serve as labelled examples. FP-growth finds the
token combinations that go with one verdict; combinations with enough support
and confidence become rules, which an inverted index from token to rule matches
against the other URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancraft.session import stored

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null where none does."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments and query names, digits written as 0."""
    segments = F.filter(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), lambda s: s != "")
    labels = F.filter(F.split(host, r"\."), lambda s: s != "")
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1)
    return F.array_sort(
        F.array_distinct(
            F.concat(
                F.transform(labels, lambda s: F.concat(F.lit("host:"), s)),
                F.transform(segments, lambda s: F.concat(F.lit("path:"), s)),
                F.transform(query, lambda s: F.concat(F.lit("query:"), s)),
            )
        )
    )


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``labelled`` (tokens, verdict): antecedent, verdict, confidence, support.

    A rule stays only where no part of its tokens gives the same verdict with
    at least its confidence. Their number is bounded by the support limit.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.concat(F.col("tokens"), F.array(verdict)).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = stored(
        mined.filter(F.col("consequent")[0].startswith("verdict:"))
        .filter(~F.exists("antecedent", lambda t: t.startswith("verdict:")))
        .select(
            F.array_sort("antecedent").alias("antecedent"),
            F.substring(F.col("consequent")[0], 9, 100).alias("verdict"),
            "confidence",
            "support",
        ),
        "url_rules",
    )
    wide, part = rules.alias("wide"), rules.alias("part")
    implied = (
        (F.col("wide.verdict") == F.col("part.verdict"))
        & (F.size("part.antecedent") < F.size("wide.antecedent"))
        & (F.size(F.array_except("part.antecedent", "wide.antecedent")) == 0)
        & (F.col("part.confidence") >= F.col("wide.confidence"))
    )
    return wide.join(part, implied, "left_anti")


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident rule for every distinct ``tokens`` array that any rule matches."""
    index = rules.select(
        F.xxhash64("antecedent", "verdict").alias("rule_id"),
        F.size("antecedent").alias("needed"),
        F.explode("antecedent").alias("token"),
        F.struct("confidence", F.size("antecedent"), "support", F.col("verdict").alias("verdict")).alias("rank"),
    )
    hits = tokens.distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    matched = hits.groupBy("tokens", "rule_id", "needed", "rank").count().filter("count = needed")
    return matched.groupBy("tokens").agg(F.max("rank").alias("best")).select("tokens", F.col("best.verdict").alias("mined"))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id", url_col: str = "url", **limits: float
) -> DataFrame:
    """Host, path, fixed rule and verdict of every row of ``pages``.

    A URL without a fixed rule gets the verdict of its best mined rule, and is
    allowed where none matches or nothing could be mined. Null URLs have an
    empty host and path and are allowed. Each row counts once, repeated or not.
    ``limits`` go to ``mine_rules``.
    """
    url = F.col(url_col)
    host, path = split_url(url)
    parts = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), host.alias("host"), path.alias("path")).select(
        "page_id",
        "host",
        "path",
        fitting_rule(F.col("host"), F.col("path"), rules).alias("fixed"),
        url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
    )
    decided = parts.filter("fixed is not null").select("page_id", "host", "path", "fixed.rule", "fixed.verdict")
    open_ = parts.filter("fixed is null")
    labelled = parts.filter("fixed is not null").select("tokens", "fixed.verdict")
    if labelled.isEmpty():
        judged = open_.withColumn("mined", F.lit(None).cast("string"))
    else:
        judged = open_.join(match_rules(open_.select("tokens"), mine_rules(labelled, **limits)), "tokens", "left")
    return decided.unionByName(
        judged.select(
            "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("mined", F.lit(ALLOW)).alias("verdict")
        )
    )
