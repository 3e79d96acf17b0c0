"""From crawled documents to token ids, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the other tables. Its result is written to the shared
folder and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import language, mixing, quality, simhash, tokenizer
from lakeworks.llm.queries import RANKS, learnable_labels
from lakeworks.llm.samples import in_fold
from lakeworks.llm.text import few_at_a_time
from lakeworks.session import run_dir

LEAST_LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality line learned from the labels; a null text ranks as an empty one."""
    few_at_a_time(spark)
    model = quality.train(docs, learnable_labels(spark, sf_dir, "quality"))
    return docs.where(quality.quality(model, F.col("text")) >= quality.KEEP_FROM)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language: those without letters, and those no language explains better than all others together."""
    few_at_a_time(spark)
    model = language.train(docs.where(~in_fold(F.col("doc_id"), 4, 2)))
    if model is None:
        return docs
    return docs.where(language.identify(model, F.col("text"))["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; different texts under one id are different documents."""
    few_at_a_time(spark)
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents so that each source comes near its target number of words.

    A document of which the mix takes one and a half times its words comes
    once or twice, by a hash of its id. Documents without words, which no mix
    can weigh, stay as they are.
    """
    mixed = mixing.mix(docs, docs.columns)
    ticket = F.pmod(F.xxhash64(F.lit("copies"), F.col("document.doc_id")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + ticket).cast("int"))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document with its id, source and language; null and empty texts have none."""
    few_at_a_time(spark)
    tokens = tokenizer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return docs.select("doc_id", "source", "lang", tokenizer.encode(tokens, F.col("text")).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_copy),
    ("source mixing", mix_sources),
    ("tokenization", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
