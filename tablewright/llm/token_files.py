"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file is a row of records in ascending id order, each followed by a line feed. A record holds whole
documents (integers are little-endian):

    4 bytes   magic ``TWID``
    uint32    bits per id
    uint64    length of the record in bytes, without the line feed
    uint64    number of documents n
    int64[n]  document ids, ascending
    uint64[n] ids in each document
    uint64[n] byte at which each document's ids start, counted from the end of this table
    bytes     the documents' ids, packed most significant bit first; every document starts on a byte

So a record can be skipped by its length, a document found by its offset, and either unpacked with a
few numpy operations.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.bpe import TextCodec
from tablewright.llm.ragged import blocks
from tablewright.session import scratch_path
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

MAGIC, _HEAD = b"TWID", "<4sIQQ"
_HEAD_BYTES = struct.calcsize(_HEAD)
#: Text characters behind one record, and records in one file: files stay near 50 MB.
RECORD_CHARS, FILE_RECORDS = 1 << 21, 32
#: Stands for a null document id in files.
NO_ID = -(1 << 63)


def bits_for(vocabulary: int) -> int:
    """Fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after another, filled up to a whole byte."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits:]).tobytes()


def unpack(data: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    """``count`` ids from the start of ``data``."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8, (count * bits + 7) // 8), count=count * bits).reshape(count, bits)
    full = np.zeros((count, 32), np.uint8)
    full[:, 32 - bits:] = flat
    return np.packbits(full, axis=1).view(">u4").ravel().astype("<u4")


def write_record(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One record of whole documents."""
    ends = np.cumsum(lengths)
    packed = [pack(ids[e - n:e], bits) for e, n in zip(ends, lengths, strict=True)]
    sizes = np.array([len(p) for p in packed], np.int64)
    table = b"".join(x.astype("<i8").tobytes() for x in (doc_ids, lengths, np.cumsum(sizes) - sizes))
    return struct.pack(_HEAD, MAGIC, bits, _HEAD_BYTES + len(table) + int(sizes.sum()), len(lengths)) + table + b"".join(packed)


def read_records(file: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Document ids and token ids of a file, in order."""
    at, view = 0, memoryview(file)
    while at < len(view):
        magic, bits, length, n = struct.unpack_from(_HEAD, view, at)
        if magic != MAGIC:
            raise ValueError(f"no record at byte {at}")
        doc_ids, lengths, starts = np.frombuffer(view, "<i8", 3 * n, at + _HEAD_BYTES).reshape(3, n)
        data = view[at + _HEAD_BYTES + 24 * n:at + length]
        for doc_id, count, start in zip(doc_ids.tolist(), lengths.tolist(), starts.tolist(), strict=True):
            yield doc_id, unpack(data[start:], count, bits)
        at += length + 1


@lru_cache(maxsize=1)
def _worker_codec(tokenizer: str) -> TextCodec:
    """The codec of this Python worker, which keeps it and the words it has met from task to task."""
    return TextCodec(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending order of the id column.

    A null or empty text is written as ``end_id`` alone; rows with equal ids stay next to each other, and
    those with a null id come first, as NO_ID.
    The files go through Spark's own writer, so a task that is run again leaves no second copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(tokenizer)
        bits = bits_for(max(codec.vocabulary, end_id + 1))
        for batch in batches:
            doc_ids, texts = batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(1).to_pylist()
            for start, end in blocks(np.array([len(t or "") + 1 for t in texts]), RECORD_CHARS):
                ids, n = codec.encode(texts[start:end])
                ids = np.insert(ids, np.cumsum(n), end_id)
                yield pa.record_batch({"record": pa.array([write_record(doc_ids[start:end], n + 1, ids, bits)], pa.binary())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    records = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: ``doc_id``, ``n_tokens``, ``ids_crc32``, its ``place`` in
    its file, the ids ``before`` it there, and ``file``, the first document and the name of the file. Files
    sort by it as they follow one another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in read_records(content.as_py())]
                if rows:
                    doc_ids, n, crc = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                    file = pa.StructArray.from_arrays([pa.array(np.full(len(n), doc_ids[0])), pa.array([name.rsplit("/", 1)[-1]] * len(n))], ["first_id", "name"])
                    yield pa.record_batch({"doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "n_tokens": n, "ids_crc32": crc, "place": np.arange(len(n)), "before": np.cumsum(n) - n, "file": file})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, place long, before long, file struct<first_id: long, name: string>")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return where each document's ids stand in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    read = ScratchTables(spark).write(read_token_files(spark, path), "token-index")
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("earlier"))
    return read.join(files, "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
