"""The package's operations applied to a folder of tables.

Each function takes the session and a folder that holds ``documents.parquet``
and, where needed, ``labels``, ``embeddings`` or ``conversations``, and returns
one row per input row with ids and digests instead of texts.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm import (
    chats,
    exact_copies,
    lattice,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    shingle_join,
    toxicity,
)
from gatelog.sources.tables import table_path


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what a function here returns, for testing."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def rank_file(tokenizers: str | None = None) -> str:
    """The tokenizer's rank file in folder ``tokenizers``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), rank_file())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90% similar sets of three-word shingles."""
    return shingle_join.similar_documents(read(spark, folder, "documents"), size=3, percent=90)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return lattice.similar_vectors(read(spark, folder, "embeddings"), cosine=0.9)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read(spark, folder, "labels")))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return exact_copies.exact_copies(read(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document has and loses, and a digest of the text that is left."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs = read(spark, folder, "documents")
    return quality.score_documents(docs, quality.train(docs, read(spark, folder, "labels")), threshold=0.3)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, where they stand, and how likely they are ones."""
    docs = read(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PATTERNS],
        F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.col("spans.evidence").alias("evidence"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix_sources(read(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no other one continues, as one training text."""
    return chats.format_chats(read(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
