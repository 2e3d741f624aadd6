"""Every job that has a SQL statement of its result is compared with DuckDB over the same tables."""

import os

import pytest

from compare import assert_same_rows, duck_query
from eventloom.plans import ingest, sensors, sql_names, sql_text, streams, taxi, words

MODULES = [taxi, sensors, words, ingest, streams]
STREAMING = {n for n in sql_names() if hasattr(streams, n)}


def job_for(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def check(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    df = job_for(name)(spark, base)
    assert_same_rows(df, duck_query(base, sql_text(name)))


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_job_matches_sql(spark, data_root, name):
    """Streaming jobs replay the odd tables (nulls, repeats) in slices, with a stop and restart."""
    check(spark, data_root, name, "odd")


@pytest.mark.parametrize("name", ["streaming_word_count", "running_word_count_text"])
def test_batch_forms_of_streaming_jobs(spark, data_root, name):
    batch_form = {"streaming_word_count": words.running_space_word_count,
                  "running_word_count_text": words.running_word_count}[name]
    base = os.path.join(data_root, "sf0.01")
    assert_same_rows(batch_form(spark, base), duck_query(base, sql_text(name)))
