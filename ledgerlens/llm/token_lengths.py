"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(counts: DataFrame) -> DataFrame:
    """How many documents have each ``n_tokens``; a null length is left out."""
    return counts.filter("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit means for the corpus, for every length that occurs as the limit.

    Suffix sums over the histogram answer all limits at once; for a limit in between, take the
    next lower row: documents that are longer stay the same.

    :return: ``context_limit``, ``documents`` of just this length, ``longer_documents``, ``share_within``
        (the quantile at which this length lies), ``total_tokens`` of the corpus, ``kept_tokens`` if
        longer documents are cut at the limit, and ``whole_tokens`` if they are left out.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    return (
        histogram.withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("all_documents", F.sum("documents").over(everything))
        .withColumn("total_tokens", F.sum(tokens).over(everything))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "documents",
            "longer_documents",
            (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within"),
            "total_tokens",
            (F.col("total_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("kept_tokens"),
            (F.col("total_tokens") - F.col("longer_tokens")).alias("whole_tokens"),
        )
    )
