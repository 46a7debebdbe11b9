"""URL filters: host and path rules found through their rarest token.

Every rule is filed under one of its literal tokens, the one that the fewest
URLs hold. A URL's tokens fetch the rules filed under them, and only those run
their regular expression. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = "[A-Za-z0-9]+"
# In a rule's path a token counts only with a separator on both sides, so that it is whole in every URL that fits.
_WHOLE_TOKEN = "(?<![A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])"


def url_host(url: str | Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _patterns(rules: DataFrame) -> DataFrame:
    """Rules with host, path, regular expression and the tokens under which they may be filed."""
    host = F.regexp_extract("rule", "(?s)^[^/]*", 0)
    path = F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1)
    return (
        rules.where(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            "rule",
            "verdict",
            F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _quoted(host), F.lit(r"(?=/|\z)"), _quoted(path)).alias("pattern"),
            F.array_distinct(F.concat(F.regexp_extract_all(host, F.lit(_TOKEN), 0), F.regexp_extract_all(path, F.lit(_WHOLE_TOKEN), 0))).alias("tokens"),
        )
    )


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)``: the longest rule that fits each URL, and what it says.

    ``rules`` holds ``rule`` (a host, then a path that begins with ``/``, as in
    ``example.com/en/``) and ``verdict``. A rule fits its host and all of its
    subdomains where the URL's path begins with the rule's. Among fitting rules
    of equal length the last in code-point order wins. Without one, ``rule`` is
    null and the verdict ``otherwise``. A null URL or one without ``://`` has an
    empty host and path. Every input row gives one row, repeated keys too.
    """
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(key), url_host(url).alias("host"), url_path(url).alias("path")
    )
    tokens = F.array_distinct(F.regexp_extract_all(F.concat_ws("/", "host", "path"), F.lit(_TOKEN), 0))
    # The empty token stands for rules without any of their own.
    in_urls = urls.select("*", F.explode(F.array_append(tokens, F.lit(""))).alias("token"))

    patterns = _patterns(rules)
    named = patterns.select(F.explode("tokens").alias("token")).distinct()
    seen = lookup_join(in_urls, named, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    filed = (
        patterns.select("rule", "verdict", "pattern", F.explode_outer("tokens").alias("token"))
        .join(seen, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("rarest"))
        .select(F.coalesce("rarest.token", F.lit("")).alias("token"), "rule", "verdict", "pattern")
    )
    fits = F.expr("CASE WHEN pattern IS NOT NULL AND concat(host, path) RLIKE pattern THEN struct(length(rule) AS size, rule, verdict) END")
    # All tokens of a URL are in one task, so each task sends on one row for each URL.
    return (
        lookup_join(in_urls, filed, "token")
        .groupBy("row", key, "host", "path")
        .agg(F.max(fits).alias("best"))
        .select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    )


HOST_RULES_SQL = """
SELECT * FROM VALUES
  ('com/', 'allow'),
  ('example.com/en/', 'block'),
  ('www.example.com/en/', 'allow'),
  ('net/es/', 'block'),
  ('net/fr/', 'block')
AS rules(rule, verdict)
"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed under the host rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(HOST_RULES_SQL))
