"""URL filtering by stated rules, then by a regression on hashed character n-grams.

Everything runs on DataFrames and Spark ML's own stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
HASH_SLOTS = 2**16

#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """The host in small letters (A-Z only); empty for NULL or without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Rule (host and path joined) and verdict of the longest rule that fits; NULL where none does.

    A rule fits its host, every subdomain of it, and paths that start with its own.
    """
    longest_first = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, start in reversed(longest_first):
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(start)
        rule = F.when(fits, F.lit(domain + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked with the part they come from."""

    def cut(mark: str, part: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - (length - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(part, at, F.lit(length))))

    framed = F.concat(F.lit("."), host, F.lit("/"))
    return F.concat(*(cut(mark, part, n) for mark, part in (("h", framed), ("p", path)) for n in GRAM_LENGTHS))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Learn from a small table of ``url`` and ``blocked`` (1 block, 0 allow), which must hold both."""
    url = F.col("url")
    rows = labelled.where("url is not null and blocked is not null").select(
        _grams(host_of(url), path_of(url)).alias("url_grams"), F.col("blocked").cast("double").alias("url_label")
    )
    stages = [
        HashingTF(inputCol="url_grams", outputCol="url_slots", numFeatures=HASH_SLOTS, binary=True),
        LogisticRegression(
            featuresCol="url_slots", labelCol="url_label", regParam=0.01, standardization=False,
            rawPredictionCol="url_raw", probabilityCol="url_odds", predictionCol="url_blocked",
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row.

    The longest fitting rule decides; where none fits, the model blocks at a
    probability over one half.  NULL urls have an empty host and path.
    """
    url = F.col("url")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("url_grams", _grams(F.col("host"), F.col("path"))))
    learnt = F.when(F.col("url_blocked") > 0, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"),
        vector_to_array("url_odds")[1].alias("block_score"),
    )
