"""Allowing or blocking pages by their URL: listed rules first, a trained model for the rest.

URLs that a rule covers are the labelled examples.  Gradient-boosted trees learn from
their lexical features and judge the URLs that no rule covers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.llm.words import ascii_lower
from coursestats.workspace import stored

MAX_TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 4


class Rule(NamedTuple):
    """A host with all its subdomains and the start of a path, and what to do with them."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); NULL when none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(
            path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digit ratio, entropy and parameter counts of a URL."""
    size = F.length(url)
    letters = F.split(url, "")
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, x: total - F.when(
        x == "", 0.0).otherwise(
            (size - F.length(F.replace(url, x, F.lit("")))) / size
            * F.log2((size - F.length(F.replace(url, x, F.lit("")))) / size)))
    return {
        "url_length": size.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "depth": (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))).cast("double"),
        "digit_ratio": _share(F.length(F.regexp_replace(url, "[^0-9]+", "")), size).cast("double"),
        "entropy": F.when(size > 0, entropy).otherwise(0.0),
        "parameters": F.length(F.regexp_replace(url, "[^&?=]+", "")).cast("double"),
        "hyphens": F.length(F.regexp_replace(host, "[^-]+", "")).cast("double"),
    }


def judge_urls(pages: DataFrame, rules: list[Rule], max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every page.

    The model is fitted on at most ``max_training_rows`` URLs that a rule covers, picked
    by hash.  The suffix statistics are the share of blocked URLs by top-level domain and
    by first path segment in that sample, drawn towards the overall share where
    examples are few.  When the examples hold only one verdict, that verdict is given
    to the rest; without any example the rest is allowed.  Repeated rows are judged
    alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    rows = stored(found.select(
        "page_id", "host", "path", "found.rule", "found.verdict",
        F.substring_index("host", ".", -1).alias("domain"),
        F.regexp_extract("path", "^/([^/]*)/", 1).alias("segment"),
        F.xxhash64("url").alias("order"), *[c.alias(name) for name, c in features.items()]))
    sample = stored(rows.where("verdict IS NOT NULL").orderBy("order", "page_id").limit(max_training_rows)
                    .withColumn("blocked", (F.col("verdict") == "block").cast("double")))
    count, share = sample.agg(F.count("blocked"), F.avg("blocked")).first()
    if not count or share in (0.0, 1.0):
        rest = F.lit("block" if share else "allow")
        return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", rest).alias("verdict"))

    def with_statistics(table: DataFrame) -> DataFrame:
        for key in ("domain", "segment"):
            # At most one row per training URL, so small enough to send to every task.
            known = sample.groupBy(F.col(key).alias("_key")).agg(
                ((F.sum("blocked") + 5 * share) / (F.count("blocked") + 5)).alias(f"{key}_blocked"))
            table = table.join(F.broadcast(known), F.col(key) == F.col("_key"), "left").drop("_key")
        return table.fillna(share, ["domain_blocked", "segment_blocked"])

    assembler = VectorAssembler(
        inputCols=[*features, "domain_blocked", "segment_blocked"], outputCol="features")
    model = GBTClassifier(
        labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=3, checkpointInterval=-1,
    ).fit(assembler.transform(with_statistics(sample)).select("features", "blocked").coalesce(4))
    judged = model.transform(assembler.transform(with_statistics(rows)))
    by_model = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"))
