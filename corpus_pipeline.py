"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents
that the step before it kept and the folder of all tables, and returns
documents with the same columns; the last one returns where each piece of each
document stands in the packed sequences. ``run`` does all of them.

Documents with null or empty texts pass all stages but the mix, which has no use
for texts without words. Rows that repeat each other share their fate, and empty
tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm import line_dedup, mixing, packing, shingle_join, toxicity
from gatelog.llm.queries import rank_file, read
from gatelog.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that at least five of them repeat."""
    # The counts of lines must not replace columns that the documents have already.
    own = {name: f"_{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    kept = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.drop("n_lines", "n_dropped").withColumnsRenamed({new: name for name, new in own.items()})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80% similar sets of five-word shingles."""
    return shingle_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out or repeated until the sources have their target weights, in the order of the mix."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece's place in sequences of 1024 tokens, which follow the order that the documents are stored in."""
    stored = docs.withColumns({"_file": F.input_file_name(), "_place": F.monotonically_increasing_id()})
    return packing.pack_documents(stored, rank_file(), order=["_file", "_place"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's result is written and read again.

    The results lie in ``output``, a new folder for each stage: sequences are
    made from the places in ``packing`` and the texts in ``source-mix``. Without it they
    go to the session's work folder.
    """
    output = output or scratch_path(spark, "corpus")
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{output.rstrip('/')}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
