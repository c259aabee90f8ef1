"""CSV files whose quoted fields hold line breaks, read by many tasks.

Spark splits a CSV file between tasks only if every line is a record. Here lines are read in
parallel first. A line continues a record if the quotes before it in the file are odd in number, which the
counts of each piece of the file tell. Only records of several lines are then put together; Spark
parses the fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of a headered file, or of a folder of such files with the same header, as text columns.

    Quotes within a field are doubled. The header is one line. Blank lines between records are skipped.
    """
    line = spark.read.option("lineSep", "\n").text(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at")]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = materialize(line.select("value", *place, quotes.alias("quotes")))
    header = lines.orderBy("file", "piece", "at").select("value").first()
    if header is None:
        raise ValueError(f"{path} has no header")

    # a row for each piece of a file: the quotes before it, and its first line
    earlier = Window.partitionBy("file").orderBy("piece")
    pieces = lines.groupBy("file", "piece").agg(F.sum("quotes").alias("held"), F.min("at").alias("first"))
    pieces = pieces.withColumns({"before": F.sum("held").over(earlier) - F.col("held"), "is_top": F.row_number().over(earlier) == 1})
    in_piece = Window.partitionBy("file", "piece").orderBy("at")
    lines = lines.withColumn("so_far", F.sum("quotes").over(in_piece)).join(pieces.drop("held"), ["file", "piece"])
    lines = lines.withColumn("after", F.col("before") + F.col("so_far")).withColumn("begins", (F.col("after") - F.col("quotes")) % 2 == 0)
    lines = lines.where(~(F.col("is_top") & (F.col("at") == F.col("first"))))
    whole = lines.where(F.col("begins") & (F.col("after") % 2 == 0)).select("value")

    # lines of longer records go by where their record begins, perhaps in an earlier piece
    parts = lines.where(~F.col("begins") | (F.col("after") % 2 == 1)).select("file", "piece", "at", "value", "begins")
    parts = parts.withColumn("record", F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(in_piece))
    last = parts.groupBy("file", "piece").agg(F.max("record").alias("last"))
    last = last.withColumn("record_before", F.last("last", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    parts = parts.join(last.drop("last"), ["file", "piece"]).withColumn("record", F.coalesce("record", "record_before"))
    joined = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("piece", "at", "value"))).alias("lines"))

    records = whole.unionByName(joined.select(F.array_join("lines.value", "\n").alias("value")))
    records = records.select(F.regexp_replace("value", "\r$", "").alias("value")).where(F.trim("value") != "")
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    names = spark.createDataFrame([(header["value"].rstrip("\r").removeprefix("\ufeff"),)], "value string")
    width = header["value"].count(",") + 1
    found = names.select(F.from_csv("value", ", ".join(f"c{k} string" for k in range(width)), options).alias("c")).first()["c"]
    columns = [name for name in found if name is not None]
    schema = ", ".join("`{}` string".format(name.replace("`", "``")) for name in columns)
    return records.select(F.from_csv("value", schema, options).alias("record")).select("record.*")
