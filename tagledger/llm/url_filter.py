"""Allowing or blocking URLs by listed rules and by mined token combinations.

Listed rules decide the URLs that they fit.  Those decisions are the labels from
which combinations of URL tokens are mined that nearly always mean a block; they
decide the remaining URLs.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): fits the host and its subdomains where the URL's path begins alike.
Rule = tuple[str, str, str]

BLOCKED = "verdict=block"
#: Least share of labelled URLs that hold a combination, and least share of those that are blocked.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.95


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """``host/path`` of the longest rule that fits columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for _, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.lit(host + path)).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of columns ``host`` and ``path``: host labels and path segments, numbers alike."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    kept = F.filter(F.concat(labels, segments), lambda x: ~x.isin("host:", "path:"))
    return F.array_sort(F.array_distinct(kept))


def mine_blocks(labelled: DataFrame) -> DataFrame:
    """``rule`` (a sorted array of tokens) for each combination that means a block, from ``tokens`` and ``blocked``."""
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(labelled.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    return rules.select(F.array_sort("antecedent").alias("rule"))


def judge_urls(df: DataFrame, rules: Sequence[Rule], url: str = "url", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rule`` is the longest listed rule that fits, and null where mined
    combinations decide: ``block`` if the URL holds one whole, else ``allow``.  A
    null URL has an empty host and path.  Each distinct set of tokens is looked up
    once, through an index from tokens to combinations.
    """
    rows = df.select(*keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(rules)).withColumn("tokens", url_tokens())
    blocking = [h + p for v, h, p in rules if v == "block"]
    listed = F.col("rule").isin(blocking)
    mined = mine_blocks(rows.where("rule is not null").withColumn("blocked", listed))
    index = mined.select("rule", F.size("rule").alias("n"), F.explode("rule").alias("token"))
    sets = rows.where("rule is null").select("tokens").distinct()
    hits = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token").groupBy("tokens", "rule", "n").count()
    hits = hits.where("count = n").select(F.col("tokens").alias("hit")).distinct()
    judged = rows.join(hits, F.col("rule").isNull() & (F.col("tokens") == F.col("hit")), "left")
    verdict = F.when(F.when(F.col("rule").isNull(), F.col("hit").isNotNull()).otherwise(listed), "block").otherwise("allow")
    return judged.select(*keep, "host", "path", "rule", verdict.alias("verdict"))
