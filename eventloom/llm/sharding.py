"""Shuffled shards of a corpus by a two-pass external shuffle.

Pass 1 scatters the rows over buckets that fit in memory, by seeded hashes of
the rows.  Pass 2 shuffles each bucket in memory (Fisher-Yates) and cuts the
resulting order into shards whose row counts differ by at most one.  Every order
of the rows is about equally likely, and no task holds more than a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, work_dir

SHARDS, BUCKET_BYTES = 16, 32 << 20


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11, bucket_bytes: int = BUCKET_BYTES,
                    folder: str | None = None) -> DataFrame:
    """``docs`` in random order: its columns and ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Equal input and seed give equal shards, however Spark deals out the rows:
    a bucket is put in order before it is shuffled.  Nulls hash like values, and
    rows that are equal in all columns are interchangeable.  Columns named
    ``shard`` or ``slot`` are replaced.  With ``folder`` the shards are written
    there as Parquet, a sub-folder ``shard=N`` each, sorted by slot.
    """
    docs = docs.drop("shard", "slot")
    names = docs.columns
    size = F.lit(0)
    for name, kind in docs.dtypes:
        size = size + (F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) if kind in ("string", "binary") else 8)
    mark = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names])
    data = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), mark.alias("mark"),
                       size.alias("bytes"))
    # Hashes are dealt to cells, some to each bucket; consecutive cells make up a bucket.
    buckets = max(1, -(-(data.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes))
    bits = min(31, (4 * buckets).bit_length())
    cell = F.shiftrightunsigned("mark", 64 - bits)
    cells = data.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).orderBy("cell").toPandas()
    rows = int(cells["n"].sum())
    bucket_of = cells["cell"].to_numpy() * buckets >> bits
    sizes = np.bincount(bucket_of, weights=cells["n"].to_numpy(), minlength=buckets).astype(np.int64)
    starts = (np.cumsum(sizes) - sizes).tolist()

    def shuffle(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        marks, bucket = table.column("mark").to_numpy(), table.column("bucket").to_numpy()
        for b in np.unique(bucket).tolist():
            at = np.flatnonzero(bucket == b)
            at = at[np.argsort(marks[at], kind="stable")]
            # Generator.permutation is a Fisher-Yates shuffle.
            at = at[np.random.default_rng([seed, b]).permutation(len(at))]
            places = starts[b] + np.arange(len(at), dtype=np.int64)
            shard = ((places + 1) * shards - 1) // rows
            slot = places - shard * rows // shards
            for start in range(0, len(at), 1000):
                part = slice(start, start + 1000)
                for batch in table.select(["row"]).take(pa.array(at[part])).combine_chunks().to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(shard[part].astype(np.int32)), pa.array(slot[part])],
                        names=["row", "shard", "slot"])

    bucket = F.shiftright(cell * buckets, bits).cast("int")
    dealt = data.select("row", "mark", bucket.alias("bucket")).repartitionById(buckets, "bucket")
    kind = data.schema["row"].dataType.simpleString()
    placed = dealt.mapInArrow(shuffle, f"row {kind}, shard int, slot long").select("row.*", "shard", "slot")
    if folder is None:
        return placed
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all stored documents as shards of equal row counts; shard and slot of each, read from the shards."""
    docs = read_corpus(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(docs, folder=work_dir(spark, "sharding") + "/shards").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
