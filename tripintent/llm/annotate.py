"""Measuring the texts of a table in Arrow batches while every row keeps all its columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.workers import ship_package

#: Takes the texts of a batch (null as empty) and returns one column for each new field.
Measure = Callable[[list[str]], list[pa.Array]]


def annotate(docs: DataFrame, start: Callable[[], Measure], fields: str) -> DataFrame:
    """Adds measures of ``text`` to each row: columns ``row`` (a struct of the input's columns), then ``fields``.

    ``start`` runs once in each task and returns the function that measures a batch. Since the input's
    columns stay inside ``row``, they can't clash with the new ones. ``row_id`` is unique in the table
    for as long as this one evaluation lives, so write the table before using it as a key.
    """
    ship_package(docs.sparkSession)
    names = ["row", *(f.split()[0] for f in fields.split(", ")), "row_id"]
    rows = docs.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, at = start(), TaskContext.get().partitionId() << 36
        for batch in batches:
            texts = [t or "" for t in batch["row"].field("text").to_pylist()]
            ids = pa.array(range(at, at + len(texts)), pa.int64())
            at += len(texts)
            yield pa.RecordBatch.from_arrays([batch["row"], *measure(texts), ids], names)

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, {fields}, row_id long")
