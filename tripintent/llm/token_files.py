"""Token ids in Arrow files of equal-length sequences, written and read by many tasks.

A file holds record batches with two fixed-size-list columns: ``ids`` and ``mask`` (false on
padding). Uncompressed batches of that form can be memory-mapped, and sequence k of a batch is a
plain slice of its buffer. Beside each file lies an index with the documents in it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent.llm.encode import encoder, in_slices, load_definition
from tripintent.llm.workers import ship_package

#: Sequences in a record batch.
BATCH = 512


class SequenceWriter:
    """Cuts a stream of ids into sequences of ``length`` and appends them to an Arrow file."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.held, self.size = length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.dtype, self.file = dtype, pa.ipc.new_file(sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        if self.size >= BATCH * self.length:
            self._write(self.size // (BATCH * self.length) * BATCH)

    def _write(self, sequences: int) -> None:
        flat, n = np.frombuffer(b"".join(self.held), self.dtype), sequences * self.length
        rest = flat[n:].tobytes()
        ids, mask = np.zeros(n, self.dtype), np.zeros(n, bool)
        ids[:len(flat)], mask[:len(flat)] = flat[:n], True
        for i in range(0, n, BATCH * self.length):
            part = slice(i, i + BATCH * self.length)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), self.length) for x in (ids, mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.held, self.size = [rest], len(rest) // self.dtype.itemsize

    def close(self) -> None:
        if self.size:
            self._write(-(-self.size // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, end_id: int = 2) -> DataFrame:
    """Encodes documents in ascending doc_id order into Arrow files under ``folder``, a new shared folder.

    Returns a row per file: path, listing (path of its documents), docs, tokens and start (tokens in the
    files before it). Each document ends with ``end_id``; a null or empty text has that id alone.
    Null doc_ids come first, repeated rows lie side by side, no documents give no files, and other
    columns are ignored. ``folder`` may be any address that Arrow's file systems open. A task that
    runs again writes under a new name, and only the files that are returned count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(load_definition(tokenizer))
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, writer, index = encoder(definition.value), TaskContext.get().partitionId(), None, None
        store, root = fs.FileSystem.from_uri(folder)
        name, docs_in, tokens = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        end = np.array([end_id], enc.dtype).tobytes()
        for batch in batches:
            if writer is None:
                store.create_dir(root)
                sinks = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("arrow", "docs")]
                writer = SequenceWriter(sinks[0], enc.dtype, length)
                schema = pa.schema([("doc_id", batch["doc_id"].type), ("n_tokens", pa.int64())])
                index = pa.ipc.new_file(sinks[1], schema)
            for first, texts in in_slices([t or "" for t in batch["text"].to_pylist()]):
                ids = [x + end for x in enc.encode(texts)]
                for x in ids:
                    writer.add(x)
                n = pa.array([len(x) // enc.dtype.itemsize for x in ids], pa.int64())
                index.write_batch(pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), n], schema=schema))
                docs_in, tokens = docs_in + len(texts), tokens + sum(n.to_pylist())
        if writer is not None:
            writer.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{name}.arrow"], "listing": [f"{name}.docs"],
                                              "docs": [docs_in], "tokens": [tokens]})

    # Rows that share a doc_id may be many, so the text's hash also takes part in the order.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    files = (ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
             .mapInArrow(run, "part long, path string, listing string, docs long, tokens long").collect())
    rows, start = [], 0
    for f in sorted(files, key=lambda r: r.part):  # one row per task
        rows.append((os.path.join(folder, f.path), os.path.join(folder, f.listing), f.docs, f.tokens, start))
        start += f.tokens
    return spark.createDataFrame(rows, "path string, listing string, docs long, tokens long, start long").withColumn(
        "doc_id", F.lit(None).cast(key))


def _open(address: str):
    store, path = fs.FileSystem.from_uri(address)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def _flat(batch: pa.RecordBatch) -> np.ndarray:
    """The real ids of a batch, without a copy where it has no padding."""
    ids = batch["ids"].values.to_numpy()
    mask = batch["mask"].values
    return ids if mask.true_count == len(mask) else ids[mask.to_numpy(zero_copy_only=False)]


def read_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Reads token files back: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is over the ids as unsigned 32-bit little-endian integers.
    """
    key = files.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with _open(row["path"]) as data, _open(row["listing"]) as names:
                reader, index, start = pa.ipc.open_file(data), pa.ipc.open_file(names), row["start"]
                held, at, k = np.empty(0, "<u4"), 0, 0
                for i in range(index.num_record_batches):
                    docs = index.get_batch(i)
                    n, sums = docs["n_tokens"].to_numpy(), []
                    for size in n.tolist():
                        crc = 0
                        while size:
                            if at == len(held):
                                held, at, k = _flat(reader.get_batch(k)).astype("<u4"), 0, k + 1
                            piece = held[at:at + size]
                            crc, at, size = zlib.crc32(piece, crc), at + len(piece), size - len(piece)
                        sums.append(crc)
                    ends = start + np.cumsum(n)
                    yield pa.RecordBatch.from_arrays(
                        [docs["doc_id"], pa.array(ends - n), docs["n_tokens"], pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start = int(ends[-1])

    # A row stands for a whole file here, so every row gets a task of its own.
    apart = files.repartition(max(1, files.count()), "path")
    return apart.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")
