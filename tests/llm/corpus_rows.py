"""Small invented corpora for the tests of the corpus operators."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType()), T.StructField("row", T.StringType()),
                       T.StructField("shard", T.StringType())])


def corpus(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None if i is None or i % 5 == 0 else "en", None if i is None or i % 4 == 0 else f"s{i % 4}",
             None if t is None else len(t), "x", "y") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Texts made up for the tests: null, empty, blank, very long, repeated, mixed white space."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Über", "naïve", "語", "#tag", "a|b", "it's"]
    texts = [None, "", " \n\t ", "one", "two words", "\x0bodd\x0cbreaks\r\nhere ", "a  b   c", "a\n  b  c"]
    texts += [" ".join(rng.choices(words, k=rng.randint(5, 200))) for _ in range(40)]
    base = [rng.choice(words) + str(k) for k in range(120)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(len(copy))] = "new" + str(rng.random())
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + ["long " * 30_000, "same line of words\n" * 30]
    return texts
