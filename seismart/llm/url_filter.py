"""URL filters: given allow and block rules first, then rules mined from labelled URLs.

A URL is taken apart into tokens, its host's labels and its path's parts.
FP-growth finds the token combinations that enough bad URLs have, and those
that go with bad labels reliably become rules. Those rules are looked up by their rarest token, so a URL
meets only rules that share one with it. Everything is DataFrame functions
and Spark's own FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.exact_dedup import LOWER, UPPER
from seismart.session import broadcast_if_at_most, materialize

ALLOW, BLOCK = "allow", "block"
#: A mined rule holds for at least so many bad URLs, or this share of all labelled ones if that is fewer.
LEAST_URLS, LEAST_SUPPORT = 10, 0.002
#: How often a URL with a rule's tokens is bad, at least.
LEAST_CONFIDENCE = 0.8
BROADCAST_RULES = 100_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: labels of the host and parts of the path that are not plain numbers."""
    hosts = F.transform(F.split(host, "[.:-]"), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.filter(F.split(path, "[/._-]"), lambda x: ~x.rlike("^[0-9]+$")), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(hosts, parts), lambda x: ~x.isin("host:", "path:")))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, as a struct (size, rule, verdict); else null.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    fitting = [
        F.when(
            ((host == on) | host.endswith(f".{on}")) & path.startswith(start),
            F.struct(F.lit(len(on + start)).alias("size"), F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, on, start in rules
    ]
    return F.greatest(*fitting, F.lit(None), F.lit(None)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _together(rows: DataFrame) -> DataFrame:
    """(token, same): for each token of ``rows`` (id, tokens) all tokens that occur in exactly the same rows, sorted."""
    places = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    tokens = rows.select("id", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(*places)
    return tokens.groupBy("n", "x", "y").agg(F.array_sort(F.collect_list("token")).alias("same")).select(F.col("same")[0].alias("token"), "same")


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules (tokens, confidence, anchor) from rows (tokens, bad).

    A rule goes if another with fewer of its tokens is at least as reliable.
    The anchor is the token of the rule that the fewest labelled URLs have.
    Tokens that occur in exactly the same labelled URLs count as one, and a rule
    names all of them; so a long title that many URLs share makes one rule.
    Without labelled rows, or where nothing is reliable, there are no rules.
    """
    whole = materialize(labelled.where("tokens IS NOT NULL").select(F.monotonically_increasing_id().alias("id"), "tokens", "bad"))
    together = materialize(_together(whole))
    one_each = whole.select("id", "bad", F.explode("tokens").alias("token")).join(together.select("token"), "token")
    rows = materialize(one_each.groupBy("id", "bad").agg(F.collect_set("token").alias("tokens")).select("tokens", "bad"))
    bad = rows.where("bad").select("tokens")
    least = max(1, min(LEAST_URLS, math.ceil(support * whole.count())))
    # Half a URL less, so that rounding never asks for one more.
    mined = FPGrowth(itemsCol="tokens", minSupport=min(1.0, (least - 0.5) / max(bad.count(), 1))).fit(bad)
    sets = materialize(mined.freqItemsets.where(F.col("freq") >= least).select(F.col("items").alias("needed"), "freq"))
    frequency = rows.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    anchored = sets.select("needed", "freq", F.explode("needed").alias("token")).join(frequency, "token")
    anchored = materialize(anchored.groupBy("needed", "freq").agg(F.min_by("token", "n").alias("token")))
    met = rows.select("tokens", F.explode("tokens").alias("token")).join(broadcast_if_at_most(anchored, anchored.count(), BROADCAST_RULES), "token")
    counted = met.where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("needed", "freq", "token").agg(F.count("*").alias("n"))
    rules = counted.select(F.col("needed").alias("tokens"), (F.col("freq") / F.col("n")).alias("confidence"), F.col("token").alias("anchor"))
    rules = materialize(rules.where(F.col("confidence") >= confidence))
    token = F.explode("tokens").alias("token")
    # Rules that share a token are compared; a shorter one has all its tokens in the longer one.
    short = rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("as_good"), F.col("tokens")[0].alias("token"))
    covered = (
        rules.select("tokens", "confidence", token).join(short, "token")
        .where((F.size("fewer") < F.size("tokens")) & (F.col("as_good") >= F.col("confidence")) & (F.size(F.array_except("fewer", "tokens")) == 0))
        .select("tokens").distinct()
    )
    kept = rules.join(covered, "tokens", "left_anti").select(F.col("tokens").alias("mined"), "confidence", "anchor", F.explode("tokens").alias("token"))
    named = kept.join(together, "token").groupBy("mined", "confidence", "anchor").agg(F.flatten(F.collect_list("same")).alias("tokens"))
    return materialize(named.select("tokens", "confidence", "anchor"))


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ids of ``urls`` (id, tokens) that some rule fits, found through the rules' anchors."""
    rules = rules.select(F.col("tokens").alias("needed"), F.col("anchor").alias("token"))
    rules = broadcast_if_at_most(rules, rules.count(), BROADCAST_RULES)
    met = urls.select("id", "tokens", F.explode("tokens").alias("token")).join(rules, "token")
    return met.where(F.size(F.array_except("needed", "tokens")) == 0).select("id").distinct()


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]], mined: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row (id, host, path, rule, verdict) for each row of ``pages``.

    A given rule decides where one fits; else the URL is blocked if a mined
    rule fits and allowed if none does. Null and malformed URLs have an empty
    host and path, fit no rule and are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    tokens = rows.select(F.xxhash64("host", "path").alias("id"), tokens_of(F.col("host"), F.col("path")).alias("tokens")).distinct()
    bad = matched(tokens, mined).select(F.col("id").alias("key"), F.lit(BLOCK).alias("mined"))
    rows = rows.withColumn("given", given_rule(F.col("host"), F.col("path"), rules)).withColumn("key", F.xxhash64("host", "path"))
    verdict = F.coalesce("given.verdict", "mined", F.lit(ALLOW))
    return rows.join(bad, "key", "left").select("id", "host", "path", F.col("given.rule").alias("rule"), verdict.alias("verdict"))
