"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host, which covers its subdomains, and the start of a path. Each
URL is expanded into the host suffixes and path starts that some rule could
name. The expressions meet the rules by a short prefix of their digest; the
full digest then confirms, and the longest rule decides.

Null URLs and URLs without ``://`` have an empty host and path. Every row gets
one verdict, repeated rows included. Equal lengths: the longer host wins, then
``block``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import ascii_lower

PREFIX = 8  #: hex digits of the digest used by the join
_SALTS = 16
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _suffix(host: Column, labels: Column) -> Column:
    return F.array_join(F.slice(F.split(host, r"\.", -1), -labels, labels), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge ``url`` of every row of ``pages`` by ``rules`` (host, path, verdict).

    Returns the other columns' owner ``page_id`` with ``host``, ``path``, the
    deciding ``rule`` (null if none fits) and the ``verdict``.
    """
    # Shapes of rules: bounded by the labels of a host name times the length of a path.
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    known = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = F.filter(known, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path")))
    named = F.transform(
        fitting,
        lambda s: _digest(_suffix(F.col("host"), s["labels"]), F.substr(F.col("path"), F.lit(1), s["chars"])),
    )
    rule_digest = _digest(F.col("host"), F.col("path"))
    keyed = rules.select(
        rule_digest.alias("rule_digest"),
        F.substring(rule_digest, 1, PREFIX).alias("prefix"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            F.length("host").alias("host_size"),
            F.col("verdict"),
            F.concat("host", "path").alias("rule"),
        ).alias("match"),
        F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"),
    )
    asked = urls.select("*", F.explode_outer(named).alias("digest")).withColumns(
        {"prefix": F.substring("digest", 1, PREFIX), "salt": (F.col("row") % _SALTS).cast("int")}
    )
    return (
        asked.join(keyed, ["prefix", "salt"], "left")
        .withColumn("match", F.when(F.col("digest") == F.col("rule_digest"), F.col("match")))
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max("match").alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
