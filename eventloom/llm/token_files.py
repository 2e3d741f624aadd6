"""Token ids as Arrow files of equal-length sequences.

Each file holds record batches of fixed-size lists: ``ids`` (sequences of
``length`` token ids) and ``mask`` (false where the last sequence is padded).
All batches but a file's last have the same number of sequences, so sequence k
is found by arithmetic, and a memory-mapped file gives it without a copy.
Documents follow each other in ascending doc_id order, across files as well; a
second Arrow file beside each lists its documents with their lengths.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.common import read_corpus, stored, text_slices, work_dir

LENGTH, BATCH, REMEMBERED = 2048, 256, 1_200_000

#: No token reaches from any other character across a following space or line end.  Texts whose
#: words stand apart by single ones are cut there; other white space is left to the tokenizer.
#: Within a word no token reaches across the border between letters or digits and ASCII marks,
#: unless an apostrophe stands there.
PIECES = re.compile(r" ?[^\W_]++(?=[!-&(-/:-@\[-`{-~ \n]|\Z)| ?[!-&(-/:-@\[-`{-~]++(?=[^\W_]|[ \n]|\Z)| ?[^ \n]+|\n")
PAIRS = ("  ", " \n", "\n ", "\n\n")
OTHER_BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]

#: Byte-level vocabularies write visible Latin-1 characters as they are and number the other bytes from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
SYMBOLS = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}


def stands_apart(text: str) -> bool:
    """Whether all white space is a single space or line end between words."""
    return not (text[-1:].isspace() or any(p in text for p in PAIRS) or any(c in text for c in OTHER_BLANKS))


class Encoder:
    """Ids of whole texts by a byte-level BPE tokenizer, with a memory of the pieces of words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.seen: dict[str, bytes] = {}

    def _texts(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces."""
        self.seen["\n"] = np.array(self.line_end[:1], self.kind).tobytes()
        kind, others = self.kind().dtype.char, []
        for piece in pieces:
            # Letters alone are one word to the tokenizer's model, which needs no search for words then.
            if (piece[1:] if piece[0] == " " else piece).isalpha():
                symbols = piece.encode().decode("latin-1").translate(SYMBOLS)
                self.seen[piece] = array(kind, [token.id for token in self.model.tokenize(symbols)]).tobytes()
            elif piece != "\n":
                others.append(piece)
        size = np.dtype(self.kind).itemsize
        for start in range(0, len(others), 10_000):
            # The rest is encoded together, a line each.
            part = others[start: start + 10_000]
            data, at = self._texts(["\n".join(part)])[0], 0
            ids = np.frombuffer(data, self.kind)
            ends = (np.append(np.flatnonzero(ids == self.line_end[0]), len(ids)) * size).tolist()
            for piece, end in zip(part, ends, strict=True):
                self.seen[piece] = data[at:end]
                at = end + size

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        simple = [len(self.line_end) == 1 and stands_apart(t) and not any(a in t for a in self.added) for t in texts]
        known, gaps = [], []
        for pieces in (PIECES.findall(t) for t, s in zip(texts, simple) if s):
            ids = list(map(self.seen.get, pieces))
            known.append(ids)
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append((ids, at, pieces[at]))
        self._learn({piece for _, _, piece in gaps})
        for ids, at, piece in gaps:
            ids[at] = self.seen[piece]
        joined, whole = map(b"".join, known), iter(self._texts([t for t, s in zip(texts, simple) if not s]))
        return [np.frombuffer(next(joined if s else whole), self.kind) for s in simple]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(definition)


class SequenceWriter:
    """Appends ids to an Arrow file of fixed-size lists."""

    def __init__(self, sink, kind, length: int, batch: int):
        self.length, self.batch, self.rest, self.held = length, batch, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.kind, self.file = kind, ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids)
        self.held += len(ids)
        full = self.length * self.batch
        if self.held >= full:
            joined = np.concatenate(self.rest)
            for start in range(0, self.held - full + 1, full):
                self._write(joined[start: start + full], full)
            self.rest = [joined[self.held - self.held % full:].copy()]
            self.held %= full

    def close(self) -> None:
        if self.held:
            padded = np.zeros(-(-self.held // self.length) * self.length, self.kind)
            padded[: self.held] = np.concatenate(self.rest)
            self._write(padded, self.held)
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, length: int = LENGTH,
                      batch: int = BATCH) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files; returns ``(part, path, n_docs, n_tokens)``.

    Every document ends with ``end_id``; a null text is empty.  Null ids come
    first, and rows that repeat an id are ordered by text.  A task that runs
    again writes new files, and only those of finished tasks are listed.
    """
    definition = open(tokenizer_file, encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches):
        encoder, task = None, TaskContext.get()
        ids, sizes = [], []
        for part in batches:
            if encoder is None:
                encoder = worker_encoder(shared.value)
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
                sink = store.open_output_stream(f"{root}/{name}.arrow")
                writer = SequenceWriter(sink, encoder.kind, length, batch)
            for rows, texts in text_slices(part, "text"):
                ids += rows.column(0).to_pylist()
                for tokens in encoder.encode([t.decode() for t in texts]):
                    writer.add(np.append(tokens, encoder.kind(end_id)))
                    sizes.append(len(tokens) + 1)
        if encoder is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.index.arrow") as out, ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [f"{folder}/{name}"],
                                          "n_docs": [len(ids)], "n_tokens": [sum(sizes)]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part long, path string, n_docs long, n_tokens long")


def read_documents(files: DataFrame) -> DataFrame:
    """Documents in the listed token files: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before; the checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        for listed in batches:
            for path, first in zip(listed.column(0).to_pylist(), listed.column(1).to_pylist()):
                store, root = fs.FileSystem.from_uri(path)
                with store.open_input_file(f"{root}.index.arrow") as source:
                    index = ipc.open_file(source).read_all()
                sizes = index.column("n_tokens").to_numpy()
                starts = np.cumsum(sizes) - sizes
                sums = []
                with store.open_input_file(f"{root}.arrow") as source:
                    file = ipc.open_file(source)
                    held, at, k = np.zeros(0, np.uint32), 0, 0
                    for start, size in zip(starts.tolist(), sizes.tolist()):
                        parts = [held[start - at:]]
                        have = len(parts[0])
                        while have < size:
                            block = file.get_batch(k).column(0).flatten().to_numpy(zero_copy_only=False)
                            parts.append(block)
                            have += len(block)
                            k += 1
                        held, at = np.concatenate(parts) if len(parts) > 1 else parts[0], start
                        sums.append(zlib.crc32(held[:size].astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [index.column("doc_id").combine_chunks(), pa.array(starts + first), pa.array(sizes),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = (files.agg(F.max("part")).first()[0] or 0) + 1
    return placed.repartitionById(parts, F.col("part").cast("int")).select("path", "first").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all stored documents to token files and read them back.

    The vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR).
    """
    folder = work_dir(spark, "token_files")
    name = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_corpus(spark, base_dir, "documents"), name, 2, f"{folder}/tokens")
    return read_documents(stored(files, folder, "files"))
