"""The operators applied to a folder of tables: documents, labels, embeddings, conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    conversations,
    encoding,
    language_id,
    near_duplicates,
    packing,
    periodic_runs,
    quality_classifier,
    secret_scan,
    toxicity,
    vector_search,
    walsh_clusters,
    whole_packing,
)
from airshed.llm import host_rules as rules
from airshed.llm.labelled import in_fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents")
    model = quality_classifier.fit(documents, _table(spark, tables_dir, "labels"), folds=5, held_out=0)
    return _with_verdict(quality_classifier.score(documents, model), folds=5, held_out=0, least=0.3)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = _table(spark, tables_dir, "documents")
    weights = toxicity.fit(documents, _table(spark, tables_dir, "labels"), folds=3, held_out=1)
    return _with_verdict(toxicity.score(documents, weights), folds=3, held_out=1, least=0.7)


def _with_verdict(scores: DataFrame, folds: int, held_out: int, least: float) -> DataFrame:
    return scores.select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    documents = _table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = language_id.predict(documents, language_id.fit(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, by its own rules and by those of its host."""
    return rules.judge(_table(spark, tables_dir, "documents"))


def maximal_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, rendered for chat training."""
    turns = _table(spark, tables_dir, "conversations")
    return conversations.render(turns, conversations.maximal(turns))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the pattern finds, and all spans."""
    found = secret_scan.find(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the ids of every document lie in training sequences of 2048 ids."""
    return packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir))


def whole_documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in training sequences of 2048 ids, whole if it fits into one."""
    return whole_packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizer_dir))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text that they decode to."""
    return encoding.digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir))


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates.classes(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors of 64 components, with a digest of each centroid."""
    found = walsh_clusters.cluster(_table(spark, tables_dir, "embeddings"),
                                   first=lambda vec_id: F.sha2(F.concat(F.lit("3:"), vec_id.cast("string")), 256))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of each text, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.scan(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fast"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.fast")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.fast")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
