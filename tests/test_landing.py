"""Landed text files keep their line numbers, and topic lines are parsed once."""

import os
import tempfile

from eventloom.plans.streams import ingest_topic_batch


def test_topic_lines_are_stored_once_and_read_from_there(spark, tmp_path):
    lines = spark.createDataFrame([(1, None, " a,5,1.5 "), (2, None, "b,5"), (3, None, "\tc\r, 6 ,\n2")],
                                  "msg_offset long, arrival_ts timestamp, value string")
    valid = ingest_topic_batch(str(tmp_path))(lines, 0)
    assert valid.inputFiles() and all(str(tmp_path) in f for f in valid.inputFiles())
    assert sorted(map(tuple, valid.select("msg_offset", "id", "timestamp", "temperature").collect())) == [
        (1, "a", 5, 1.5), (3, "c", 6, 2.0)]
