"""Allow or block URLs by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (host, then the start of the path) that covers a URL, or null.

    A rule covers its host and all subdomains. Of rules of equal length the
    first in ascending order wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        name, slash, rest = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _grams(text: Column, mark: str, sizes: tuple[int, ...]) -> list[Column]:
    """Character n-grams with a mark in front, one array per size."""
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    return [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - n + 1)),
                        lambda i: F.concat(F.lit(mark), padded.substr(i, F.lit(n)))) for n in sizes]


def grams(host: Column, path: Column, sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    return F.concat(*_grams(host, "h", sizes), *_grams(path, "p", sizes))


def train(labelled: DataFrame, buckets: int = 1 << 14, sure: float = 0.75) -> PipelineModel | str:
    """Learn from ``host``, ``path`` and ``verdict`` (allow or block).

    A URL is blocked only if the model gives that a probability of ``sure``,
    so a host of unknown syllables is let through. With one verdict only, that verdict is the model; with no rows it is
    ``allow``.
    """
    rows = labelled.where("verdict IS NOT NULL").select(grams(F.col("host"), F.col("path")).alias("grams"),
                                                        (F.col("verdict") == "allow").cast("double").alias("label"))
    kinds = [r[0] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return "block" if kinds == [0.0] else "allow"
    hashing = HashingTF(inputCol="grams", outputCol="hashed", numFeatures=buckets, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(featuresCol="hashed", maxIter=20, regParam=0.01, threshold=1 - sure)]).fit(rows)


def judge(pages: DataFrame, rules: Mapping[str, str], model: PipelineModel | str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page: the rule's verdict, else the model's."""
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    found = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    if isinstance(model, str):
        learned = F.lit(model)
    else:
        found = model.transform(found.withColumn("grams", grams(F.col("host"), F.col("path"))))
        learned = F.when(F.col("prediction") == 1.0, "allow").otherwise("block")
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    return found.select("page_id", "host", "path", "rule", F.coalesce(decided, learned).alias("verdict"))
