"""Registered jobs over the corpus tables: each reads its table, applies one operator and returns one row per result.

Every function takes the Spark session and the folder that holds one Parquet
table per name, and works over the whole table.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import (
    ball_tree,
    divergence,
    language,
    language_model,
    minhash,
    mixing,
    periodic,
    projections,
    quality,
    simhash,
    tokenizer,
    toxicity,
    urls,
)
from lakeworks.llm.labelled_urls import labelled_urls
from lakeworks.llm.samples import in_fold
from lakeworks.llm.text import few_at_a_time

#: Verdicts by host and start of path; a rule also covers the host's subdomains, and the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    few_at_a_time(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def learnable_labels(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    """The labels that models may learn from: all but a fifth of the documents, kept for measuring."""
    return (table(spark, sf_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
            .select("doc_id", F.col(label).alias("label")))


def url_model(spark: SparkSession) -> PipelineModel | str:
    """The URL model, trained on the table of labelled URLs."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, verdict string")
    return urls.train(labelled.select(urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"), "verdict"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block every crawled page by its URL.

    Rules decide first. The rest is judged by a model that learned from
    URLs labelled by what their host offers, whatever the rules say.
    """
    return urls.judge(table(spark, sf_dir, "pages"), URL_RULES, url_model(spark))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    documents = table(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.train(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is toxic, by a model that never saw the held-out fifth."""
    documents = table(spark, sf_dir, "documents")
    model = toxicity.train(documents, learnable_labels(spark, sf_dir, "toxic"))
    scored = documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                              toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept, by a ranking that never saw the held-out fifth."""
    documents = table(spark, sf_dir, "documents")
    model = quality.train(documents, learnable_labels(spark, sf_dir, "quality"))
    scored = documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                              quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix(table(spark, sf_dir, "documents")).select("document.doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    The rank file is read once where the job is submitted; ``folder``
    defaults to the one that TOKENIZER_DIR names.
    """
    tokens = tokenizer.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))
    documents = table(spark, sf_dir, "documents")
    return documents.select("doc_id", tokenizer.digest(tokens, F.col("text")).alias("coded")).select("doc_id", "coded.*")


def usable_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings as doubles, without those that are null or hold a null or non-finite component."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return vectors.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def exact_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, its components in steps of 1/256."""
    steps = usable_vectors(spark, sf_dir).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return ball_tree.largest_products(steps, F.col("vec_id") % 50 == 0, whole=True)


def near_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the twenty largest inner products of every twentieth vector, zero vectors left out."""
    vectors = usable_vectors(spark, sf_dir).where(F.exists("vector", lambda x: x != 0))
    return projections.nearest(vectors, F.col("vec_id") % 20 == 0)


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document by word frequency and by the language model; a fifth is held out."""
    scored = language_model.score(table(spark, sf_dir, "documents"), ~in_fold(F.col("doc_id"), 5, 1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source strays from the others of its language, and the terms that set it apart."""
    return divergence.audit(table(spark, sf_dir, "documents"))


def shared_shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs, and which of each group is kept."""
    return minhash.near_duplicates(table(spark, sf_dir, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the text without repeats."""
    found = documents.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), "collapsed",
                         F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").alias("lines"))
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
