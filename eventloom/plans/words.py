"""Word jobs over ``text_lines`` and ``timed_words``."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventloom.operators import lateness, routing, running, windows, word_index
from eventloom.sources.collections import number_sequence
from eventloom.session import new_work_dir
from eventloom.sources.tables import read_table


def batch_word_count(spark, base_dir):
    """Occurrences of every single-space token over all lines."""
    return running.word_count(read_table(spark, base_dir, "text_lines"))


def line_tokens(spark, base_dir):
    """Every single-space token of every line with its position."""
    tokens = routing.token_rows(read_table(spark, base_dir, "text_lines"))
    return tokens.withColumn("nonempty", F.length("token") > 0)


def token_split_select(spark, base_dir, target: str = "very"):
    """Non-empty tokens tagged as the target word or 'other', delivered as one output per tag."""
    tokens = routing.token_rows(read_table(spark, base_dir, "text_lines"), keep_empty=False)
    out = os.path.join(new_work_dir(spark, "token_split_select"), "outputs")
    tagged = routing.tag_tokens(tokens, target)
    routing.deliver_routes(tagged, out, "tag")
    return routing.read_routes(spark, out, tagged.schema).select("line_id", "position", "token", "tag")


def word_count_files(spark, path: str):
    """Read text files line by line (line feeds only) and count every single-space token."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return running.word_count(lines)


def connect_comap(spark, base_dir):
    """Numbers 1..10 doubled, interleaved with every token paired with 1."""
    tokens = routing.token_rows(read_table(spark, base_dir, "text_lines"))
    return routing.connect_map(number_sequence(spark, 1, 10), tokens)


def tumbling_word_count(spark, base_dir):
    """Words per 5 s event-time window with a zero-delay watermark."""
    return lateness.tumbling_word_count(read_table(spark, base_dir, "timed_words"), 5000)


def proctime_line_count(spark, base_dir):
    """Identical lines per 5 s window of arrival (processing) time."""
    return windows.processing_time_line_count(read_table(spark, base_dir, "sensor_lines"))


def running_space_word_count(spark, base_dir):
    """Running count of each exact non-empty space-separated word, one row per token."""
    return running.running_space_word_count(read_table(spark, base_dir, "text_lines"))


def running_word_count(spark, base_dir):
    """Running count of each lower-cased ``\\W+`` word, one row per token."""
    return running.running_word_count(read_table(spark, base_dir, "text_lines"))


def word_search_index(spark, base_dir):
    """A stored index telling for each word which files and lines hold it and how much it says about each file."""
    path = os.path.join(new_work_dir(spark, "word_search_index"), "index")
    index = word_index.word_index(read_table(spark, base_dir, "text_lines"))
    word_index.write_word_index(index, path)
    return spark.read.schema(index.schema).parquet(path).select(index.columns)
