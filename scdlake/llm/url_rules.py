"""Allow and block decisions on URLs by pattern rules.

A rule names a host, which covers its subdomains, and the beginning of a path.
Running every rule's regular expression on every URL would cost their product.
Each rule is therefore filed under the rarest of the tokens that any URL it
fits must hold, as counted over the URLs at hand; a URL fetches the rules filed
under its own tokens, and only those run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates the tokens of a host and path.
SEPARATORS = r"[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is ``host/path``; a host of ``*word*`` fits where the word is a part of any label."""

    pattern: str
    action: str

    @property
    def tokens(self) -> list[str]:
        """Tokens that a fitting URL holds whole; the pattern's end may be the middle of one."""
        whole = re.match(r"(?s)(.*[^a-z0-9])?", self.pattern.lower())[0]
        return [t for t in re.split(SEPARATORS, whole) if t]

    @property
    def regex(self) -> str:
        """Java regular expression for the host in lower case and the path, put together."""
        host, _, path = self.pattern.partition("/")
        if host.startswith("*"):
            return rf"^([^/]*[.-])?\Q{host.strip('*')}\E([.-][^/]*)?(/|$)"
        return rf"^([^/]*\.)?\Q{host.lower()}/{path}\E"


def url_host(url: Column) -> Column:
    """Host between ``://`` and the path, A-Z in lower case; empty without ``://`` and for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Of the rules that fit, one that names a host wins over one with ``*``, then
    the longest pattern, then the last in alphabetical order. Without one, ``rule`` is null and
    ``verdict`` is ``default``. Columns of the input with these names are
    replaced. ``rules`` is a list in memory, so its index is small enough to
    send to every task.
    """
    spark = df.sparkSession
    urls = df.select(F.col(url).alias("_url")).groupBy("_url").count().select(
        "_url", F.concat(url_host(F.col("_url")), url_path(F.col("_url"))).alias("_place"), "count")
    words = urls.withColumn("_token", F.explode(F.array_distinct(F.split(F.lower("_place"), SEPARATORS)))).where("_token != ''")
    filed = spark.createDataFrame(
        [(r.pattern, r.action, r.regex, t) for r in rules for t in r.tokens],
        "_rule string, _action string, _regex string, _token string")
    seen = words.join(F.broadcast(filed.select("_token").distinct()), "_token").groupBy("_token").agg(F.sum("count").alias("_n"))
    index = filed.join(seen, "_token").groupBy("_rule", "_action", "_regex").agg(
        F.count("*").alias("_found"), F.min_by("_token", F.struct("_n", "_token")).alias("_token"))
    needed = spark.createDataFrame([(r.pattern, len(r.tokens)) for r in rules], "_rule string, _needed int")
    index = index.join(needed, "_rule").where("_found = _needed").select("_rule", "_action", "_regex", "_token")
    fitting = words.join(F.broadcast(index), "_token").where("_place rlike _regex").groupBy("_url").agg(
        F.max(F.struct(~F.col("_rule").startswith("*"), F.length("_rule"), "_rule", "_action")).alias("_best"))
    kept = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return df.withColumn("_at", F.col(url)).join(fitting, F.col("_at") == F.col("_url"), "left").select(
        *[f"`{c}`" for c in kept], url_host(F.col("_at")).alias("host"), url_path(F.col("_at")).alias("path"),
        F.col("_best._rule").alias("rule"), F.coalesce("_best._action", F.lit(default)).alias("verdict"))
