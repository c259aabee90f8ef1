"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept and the folder of tables (for ``labels.parquet``), and returns a DataFrame;
all but the last return the columns of the documents. :func:`run` writes each stage's
result as a Parquet table and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import jobs, mixing, near_duplicates, packing, quality
from ledgerlens.scratch import Scratch


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for good text."""
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources' documents to their target weights; a document may be drawn up to three times."""
    return mixing.draw_documents(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.word_tokenizer(), capacity=2048)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number > 1:
            scratch.release(f"stage-{number - 1}")
    return docs
