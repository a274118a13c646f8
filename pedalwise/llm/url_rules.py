"""Allow or block web pages by rules on host and path.

A rule is written ``host/path`` and fits its host and all subdomains when the url's path
starts with the rule's path; ``*`` in a path stands for any characters. The longest fitting
rule decides. Rules are indexed by their rarest literal token (a host label or a whole path
segment, counted over all urls): a url looks up only the rules filed under its own tokens,
and only those run their regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The rules of the page filter: what they fit, and the verdict.
PAGE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Host labels, and path segments with a slash in front so that the two never mix."""
    segments = F.transform(F.split(F.substring(path, 2, 1 << 30), "/"), lambda s: F.concat(F.lit("/"), s))
    return F.array_distinct(F.concat(F.split(host, r"\."), F.when(path == "", F.array().cast("array<string>")).otherwise(segments)))


def _rule_table(rules: DataFrame) -> DataFrame:
    """Add each rule's regular expression over host and path, and the tokens every fitting url has."""
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")

    def quoted(literal: Column) -> Column:
        return F.regexp_replace(literal, r"([^A-Za-z0-9/*])", r"\\$1")

    pattern = F.concat(F.lit(r"(?s)^([^/]*\.)?"), quoted(host), F.replace(quoted(path), F.lit("*"), F.lit(".*")))
    # The last segment may go on in the url, and a segment with a star has no fixed text.
    whole = F.filter(F.split(F.regexp_replace(path, "[^/]*$", ""), "/"), lambda s: (s != "") & ~s.contains("*"))
    tokens = F.concat(F.split(host, r"\."), F.transform(whole, lambda s: F.concat(F.lit("/"), s)))
    return rules.select("rule", F.col("verdict").alias("rule_verdict"), pattern.alias("pattern"), tokens.alias("tokens"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page row: page_id, host, path, rule (null when none fits) and verdict.

    pages: page_id, url. rules: rule (``host/path``), verdict. Of fitting rules of equal
    length, the last in alphabetical order decides. A url that is null or has no ``://`` has
    an empty host and path, which no rule fits, and gets the default verdict. Repeated pages
    are judged one by one.
    """
    urls = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("row", F.monotonically_increasing_id()))
    table = _rule_table(rules.where("rule is not null").distinct())
    tokens = table.select("rule", F.explode("tokens").alias("token"))
    seen = (urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
            .join(tokens.select("token").distinct(), "token", "left_semi").groupBy("token").count())
    rarest = (tokens.join(seen, "token", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("rule_token")))
    index = table.drop("tokens").join(rarest, "rule")

    fits = (F.col("token") == F.col("rule_token")) & F.expr("concat(host, path) rlike pattern")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "rule_verdict")))
    return (urls.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path"))))
            .join(index, fits, "left")
            .groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"),
                                F.first("path").alias("path"), best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page filter's verdict on the url of every page, with the rule that decided."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"),
                      spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                                                               for rule, verdict in PAGE_RULES]))))
