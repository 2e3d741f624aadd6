"""A search index over text files: where each word occurs and how much it says about a file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.numbers import col_of
from eventloom.functions.text import word_tokens

# Folders of a stored index; a word's entries all lie in one of them.
BUCKETS = 64


def word_index(lines: DataFrame) -> DataFrame:
    """Per file and word: occurrences, line numbers, files that hold the word, and n * ln(files / docs).

    Words are counted per line and then per file before files are counted, so
    a word found everywhere is one row per file by then.
    """
    files = lines.agg(F.count_distinct("doc_name")).scalar()
    per_line = (lines.select("doc_name", "line_no", F.explode(word_tokens("line")).alias("word"))
                .groupBy("doc_name", "word", "line_no").agg(F.count(F.lit(1)).alias("n")))
    per_file = per_line.groupBy("doc_name", "word").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines"))
    docs = per_line.select("doc_name", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    return (per_file.join(docs, "word")
            .select("doc_name", "word", "n", "lines", "docs", (F.col("n") * F.log(files / F.col("docs"))).alias("weight")))


def _bucket(word) -> Column:
    return F.pmod(F.xxhash64(col_of(word)), F.lit(BUCKETS)).cast("int")


def write_word_index(index: DataFrame, path: str) -> None:
    """Store the index by groups of words, sorted by word, so that a lookup reads a few row groups of one folder."""
    (index.withColumn("bucket", _bucket("word")).repartitionByRange("bucket", "word", "doc_name")
     .sortWithinPartitions("bucket", "word", "doc_name").write.partitionBy("bucket").parquet(path))


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word`` (lower case), the most telling first."""
    found = spark.read.parquet(path).where((F.col("bucket") == _bucket(F.lit(word))) & (F.col("word") == word))
    return found.drop("bucket").orderBy(F.desc("weight"), "doc_name")
