"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept.  ``run`` writes every stage's result as Parquet to the shared
folder and reads it again for the next, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.context import new_output_dir
from sparkwell.llm import bpe, decontaminate, personal_data, quality, simhash
from sparkwell.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = quality.fit_quality(docs.where(~quality.held_out()), read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.ACCEPT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicates keep the document with the smallest id; rows without an id stay."""
    repeats = simhash.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(found(F.col("text"))) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of data in place of every span, as in ``[EMAIL]``; ``n_chars`` follows the new text."""
    spans = personal_data.personal_spans(personal_data.fit_span_field(docs))
    found = docs.withColumn("_spans", spans(F.col("text")))
    text = F.when(F.size("_spans") > 0, personal_data.masked(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids, their number and hash, and the hash of what they decode to."""
    return bpe.with_token_digests(docs, bpe.rank_lines(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    folder = new_output_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
