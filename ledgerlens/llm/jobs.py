"""Corpus jobs over a folder of tables, with production parameters.

Each takes the session and the folder that holds ``documents.parquet``, ``labels.parquet``
and so on, works on the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat,
    collocations,
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_lengths,
    tokens,
    vector_search,
)
from ledgerlens.llm.personal_examples import labelled_examples


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the token jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document, at a shingle similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"), similarity_percent=85)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids is held out from learning."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    model = quality.fit_quality(documents, _table(spark, tables, "labels").filter(~held_out))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.expr("cast(score >= 0.7 as int)").alias("predicted"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    return packing.placements(_table(spark, tables, "documents"), word_tokenizer(), capacity=2048)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 takes."""
    mix = mixing.mix_sources(_table(spark, tables, "documents"))
    return mix.withColumn("taken", F.expr("aggregate(draws, 0L, (sum, d) -> sum + d.words)"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, on components in 256ths."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = "not exists(x, v -> v is null or isnan(v) or abs(v) = double('infinity'))"
    vectors = vectors.filter(finite).select("vec_id", F.expr("transform(x, v -> floor(256 * v))").alias("vector"))
    return vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    counts = tokens.token_counts(_table(spark, tables, "documents"), word_tokenizer())
    return token_lengths.context_limits(token_lengths.length_histogram(counts))


def repaired_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation with legal roles, rendered."""
    return chat.format_chats(_table(spark, tables, "conversations"))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = _table(spark, tables, "pages")
    return main_text.main_text(pages, main_text.fit_main_text(pages)).withColumn("n_chars", F.length("text").cast("bigint"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written in full, and all spans."""
    found = personal_data.personal_data(_table(spark, tables, "documents"), personal_data.fit_tagger(labelled_examples()))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    counts = [F.expr(f"cast(size(filter(spans, s -> s.written and s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in personal_data.KINDS]
    digest = F.sha2(F.expr(listed("filter(spans, s -> s.written)")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.collocations(_table(spark, tables, "documents"), least=100, top=2000)
