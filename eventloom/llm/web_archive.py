"""Web archives (WARC) without repeated payloads.

Pages with equal payloads are stored once: one record keeps the payload as a
response, and the others become revisit records that refer to it.  Only record
headers are shuffled to resolve this.  Archives are written by Spark's text
writer, with the record separator as its line separator, so a lost executor
leaves no partial files behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, work_dir

SMALLEST, END, PER_FILE = 1000, "\r\n\r\n", 5000


def headers(pages: DataFrame) -> DataFrame:
    """Record headers ``(page_id, url, payload_digest, payload_bytes)`` of ``pages``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select("page_id", "url", F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))


def resolve_revisits(records: DataFrame, smallest: int = SMALLEST) -> DataFrame:
    """Records that revisit another: ``(page_id, payload_digest, refers_to, refers_to_url)``.

    Of records with equal payloads of at least ``smallest`` bytes the one with the
    largest page_id is the original.  Rows that repeat its page_id are originals
    too.  A record without page_id cannot be referred to, and revisits an
    original if there is one.
    """
    large = records.where(F.col("payload_bytes") >= smallest)
    originals = large.groupBy("payload_digest").agg(
        F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("original"),
        F.count("*").alias("n")).where("n > 1 and original is not null")
    met = large.select("page_id", "payload_digest").join(originals, "payload_digest")
    return met.where(~F.col("page_id").eqNullSafe(F.col("original.page_id"))).select(
        "page_id", "payload_digest", F.col("original.page_id").alias("refers_to"),
        F.col("original.url").alias("refers_to_url")).distinct()


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def _address(url: Column) -> Column:
    return F.regexp_replace(url.cast("string"), r"[\x00-\x20\x7F]", "%20")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, smallest: int = SMALLEST, records_per_file: int = PER_FILE) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC 1.1 files, repeated payloads as revisits.

    A null html is an empty payload, a null url leaves the address out.
    """
    data = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    revisits = resolve_revisits(headers(pages), smallest).select(
        F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to", "refers_to_url")
    payload = F.col("html").cast("binary")
    data = data.withColumn("digest", F.sha1(payload)).withColumn("bytes", F.octet_length(payload))
    data = data.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes").cast("string"))),
        F.lit(END))
    length = F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))
    warc = _header(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", _address(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(again, _record_id(F.col("refers_to")))),
        ("WARC-Refers-To-Target-URI", F.when(again, _address(F.col("refers_to_url")))),
        ("Content-Type", F.when(again, "application/http").otherwise("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")))
    record = F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit(END), http, F.when(again, "").otherwise(F.col("html")))
    data.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(folder)


def _fields(source) -> dict[str, str]:
    """Header lines up to the empty line, after the first line."""
    found = {}
    source.readline()
    while (line := source.readline().strip()):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def parse_archive(content: bytes):
    """The records of a gzipped archive, as ``(WARC fields, HTTP fields, payload)``.

    The archive is decompressed as it is read, so only one record is held at a
    time.  It may be compressed as a whole or record by record.
    """
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as source:
        while source.read(5) == b"WARC/":
            warc = _fields(source)
            start, length = source.tell(), int(warc["content-length"])
            http = _fields(source)
            yield warc, http, source.read(start + length - source.tell())
            source.read(len(END))


def _page_id(record_id: str | None) -> int | None:
    value = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of archives: ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``.

    A response's size and digest are taken from its payload, a revisit's from its
    headers, which describe the payload that it refers to.  ``payload`` is null
    for revisits, and for all records without ``payloads``.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for warc, http, payload in parse_archive(content.as_py()):
                    response = warc["warc-type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if response else warc["warc-payload-digest"][5:]
                    rows.append((_page_id(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                                 _page_id(warc.get("warc-refers-to")),
                                 len(payload) if response else int(http["content-length"]), digest,
                                 payload if payloads and response else None))
                    held += len(payload) if payloads else 100
                    if held > 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all stored pages to archives and read the records back."""
    folder = f"{work_dir(spark, 'web_archive')}/archives"
    write_archives(read_corpus(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
