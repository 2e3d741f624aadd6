import os
import sys

from eventloom.llm.common import read_corpus

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf_odd):
    docs = read_corpus(spark, sf_odd, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_odd).cache()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left and left <= ids, name
        ids = left
    shards = corpus_pipeline.STAGES[-1][1](spark, docs, sf_odd)
    assert shards.count() == docs.count()
