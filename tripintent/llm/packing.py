"""Packing documents into fixed-length training sequences by concatenating and cutting.

All documents follow one another as one long stream of tokens that is cut every ``window`` tokens,
so only the last sequence has padding. The token table is written once; sums of its partitions'
tokens give each partition its place in the stream, and sums within a partition each document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripintent.llm.encode import encoder, in_slices, load_definition
from tripintent.llm.workers import ship_package
from tripintent.sources.storage import new_folder


def token_table(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes and reads back doc_id, ids (unsigned 32-bit little-endian), n, and the document's place.

    ``part`` is the task that encoded the document and ``before`` the tokens that came before it there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(load_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, before = encoder(definition.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, texts in in_slices([t or "" for t in batch["text"].to_pylist()]):
                ids = [np.frombuffer(x, enc.dtype).astype("<u4").tobytes() + end for x in enc.encode(texts)]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                ends = before + np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(ids, pa.binary()), pa.array(n),
                     pa.array([part] * len(texts), pa.int32()), pa.array(ends - n)],
                    ["doc_id", "ids", "n", "part", "before"])
                before = int(ends[-1])

    key = docs.schema["doc_id"].dataType.simpleString()
    folder = new_folder(spark, "tokens")
    (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids binary, n long, part int, before long")
     .write.option("compression", "zstd").parquet(folder))
    return spark.read.parquet(folder)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Returns doc_id, start (the document's tokens before the piece), length, ids (unsigned 32-bit
    little-endian), doc_tokens, sequence_id and offset (the piece's place in its sequence). Every
    sequence but the last is full. A null or empty text is a document of the end token alone;
    repeated rows are packed each; no documents give no pieces. Other columns are ignored.
    """
    tokens = token_table(docs, tokenizer, end_id)
    # One row per task of the encoding job, so one task can sum them and every executor can hold them.
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    at = F.col("base") + F.col("before")
    first, last = F.floor(at / window), F.floor((at + F.col("n") - 1) / window)
    pieces = (tokens.join(F.broadcast(bases), "part")
              .select("doc_id", "ids", F.col("n").alias("doc_tokens"), at.alias("at"),
                      F.explode(F.sequence(first, last)).alias("sequence_id")))
    begin = F.greatest("at", F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * window)
    start, length = begin - F.col("at"), end - begin
    return pieces.select(
        "doc_id", start.alias("start"), length.alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))
