"""Stints, occupancy and the word index on a few rows worked out by hand."""

import math
import os
import random
import tempfile

import pytest

from eventloom.operators import word_index


def test_a_word_is_found_in_its_own_folder(spark):
    lines = [("a", 1, "The cat, the CAT"), ("a", 1, "cat"), ("a", 3, "dog"), ("b", 1, "the end"), ("c", 1, "")]
    index = word_index.word_index(spark.createDataFrame(lines, "doc_name string, line_no int, line string"))
    path = os.path.join(tempfile.mkdtemp(prefix="index-", dir=spark.conf.get("spark.checkpoint.dir")), "index")
    word_index.write_word_index(index, path)
    found = word_index.look_up(spark, path, "the")
    assert [(r.doc_name, r.n, r.lines, r.docs) for r in found.collect()] == [("a", 2, [1], 2), ("b", 1, [1], 2)]
    assert [(r.n, r.lines, r.weight) for r in word_index.look_up(spark, path, "cat").collect()] == [(3, [1], pytest.approx(3 * math.log(3)))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,the)" in plan
