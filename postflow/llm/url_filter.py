"""URL filters: rules for hosts and paths, and a classifier for what no rule decides.

The classifier is gradient-boosted trees over lexical features of a URL: lengths, depth,
ratio of digits, entropy of the characters, counts of parameters and hyphens, and how
common the host's suffix is.  It learns from URLs that are labelled by the words in
their host.  All steps are Spark SQL expressions and Spark ML, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.training import bounded_sample
from postflow.workspace import work_root

#: Words of host names that label a URL as unwanted: gambling, pills, adult content, loans and trackers.
UNWANTED_WORDS = (
    "casino casinos bet bets betting poker slots jackpot lottery pills pharmacy viagra cialis porn xxx sex adult escort "
    "loan loans payday crypto replica ads adserver banner track tracker tracking clicks spam warez torrent"
).split()
PER_LABEL = 5000
#: Suffixes up to which their shares are sent to every task instead of being joined by a shuffle.
BROADCAST_SUFFIXES = 100_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_length", "suffix_share"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of the (host, path, verdict) rules that fits, as text, and its verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    texts, verdicts = [], []
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        texts.append(F.when(fits, F.lit(rule_host + rule_path)))
        verdicts.append(F.when(fits, F.lit(verdict)))
    none = F.lit(None).cast("string")
    return F.coalesce(*texts, none), F.coalesce(*verdicts, none)


def _suffix(host: Column | str) -> Column:
    return F.substring_index(host, ".", -1)


def _features(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the features to rows with ``url``, ``host`` and ``path``; a null URL has those of an empty one."""
    rows = rows.join(suffixes, _suffix("host") == F.col("known_suffix"), "left").drop("known_suffix")
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, signs: F.length(text) - F.length(F.translate(text, signs, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when((c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0))
    values = [
        F.length(url), F.length(host), F.length(path), count(path, "/"), count(host, ".") + 1, count(url, "0123456789") / size, entropy, count(url, "&=?"), count(host, "-"), F.length(_suffix(host)),
        F.coalesce("suffix_share", F.lit(0.0)),
    ]
    return rows.withColumns({name: value.cast("double") for name, value in zip(FEATURES, values)})


@dataclass
class UrlModel:
    """``suffixes`` holds each ``known_suffix`` with its ``suffix_share`` of all URLs.  Without trees, no URL is unwanted."""

    suffixes: DataFrame
    trees: GBTClassificationModel | None


def fit(urls: DataFrame, url: str = "url", per_label: int = PER_LABEL) -> UrlModel:
    """Learn from about ``per_label`` URLs with an unwanted word in the host and as many others."""
    work_root(urls.sparkSession)
    host, path = host_and_path(F.col(url))
    rows = urls.select(F.col(url).alias("url"), host.alias("host"), path.alias("path")).where("host <> ''")
    rows = rows.withColumn("label", F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS))).cast("int"))
    counts = rows.groupBy(_suffix("host").alias("known_suffix")).count().checkpoint()
    known, total = counts.agg(F.count("*"), F.sum("count")).first()
    suffixes = counts.select("known_suffix", (F.col("count") / F.lit(total)).alias("suffix_share"))
    suffixes = F.broadcast(suffixes) if known <= BROADCAST_SUFFIXES else suffixes
    sample = bounded_sample(rows, "label", "url", per_label)
    sample = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(sample, suffixes)).select("label", "weight", "features").checkpoint().coalesce(1)
    if sample.select("label").distinct().count() < 2:
        return UrlModel(suffixes, None)
    return UrlModel(suffixes, GBTClassifier(labelCol="label", weightCol="weight", maxIter=15, maxDepth=4, seed=7).fit(sample))


def judge(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str, str]] = (), url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rule`` is null where the classifier decided.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "ruled": verdict})
    judged = F.lit("allow")
    if model.trees:
        rows = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(rows, model.suffixes)))
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select(F.col("id").alias(key), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"))
