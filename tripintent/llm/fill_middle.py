"""Rearranging texts for fill-in-the-middle training.

A text is cut into units (runs of letters, and every other character by itself). Two cuts, drawn from a
hash of the document's id, part the units into prefix, middle and suffix, which are put together again in
an order that lets a model see what comes before and after the gap first. All steps on texts work on
whole Arrow columns: lists of units, their ordinals and roles, and joined pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripintent.llm.encode import in_slices
from tripintent.llm.workers import ship_package

#: A unit in UTF-8: letters in a row, or one character with all its bytes.
_UNIT = rb"([A-Za-z]+|[\x00-\x7F]|[\x80-\xFF][\x80-\xBF]*)"
#: A byte that UTF-8 never uses.
_BETWEEN = b"\xff"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def units(texts: pa.Array) -> pa.ListArray:
    """Each text's units, as lists of bytes."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT, rb"\1" + _BETWEEN)
    return pc.split_pattern(pc.binary_slice(marked, 0, -1), _BETWEEN)


def pieces(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of units in each text, and its prefix, middle and suffix between the two cuts."""
    lists = units(texts)
    sizes = pc.if_else(pc.equal(pc.binary_length(texts), 0), 0, pc.list_value_length(lists)).to_numpy(zero_copy_only=False).astype(np.int64)
    one, two = (d % (sizes + 1) for d in draws)
    cuts = np.minimum(one, two), np.maximum(one, two)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    begins = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
    ordinal = np.arange(len(flat)) - begins[parent]
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    out = []
    for k, count in enumerate((cuts[0], cuts[1] - cuts[0], sizes - cuts[1])):
        # An empty text has one empty unit, which belongs to no piece.
        mine = pc.filter(flat, pa.array((role == k) & (sizes[parent] > 0)))
        rebuilt = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int64()), mine)
        out.append(pc.binary_join(rebuilt, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return sizes, out


def rearrange(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], plain: np.ndarray, suffix_first: np.ndarray) -> dict[str, pa.Array]:
    """Forms and outputs of a batch of texts without nulls."""
    n, (prefix, middle, suffix) = pieces(texts, draws)
    plain = pc.or_(pa.array(plain), pc.or_(pc.equal(pc.binary_length(texts), 0), pc.match_substring_regex(texts, "<[PSM]>")))
    join = lambda *parts: pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")))
    psm, spm = join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    form = pc.if_else(plain, "plain", pc.if_else(pa.array(suffix_first), "spm", "psm"))
    nothing = pa.scalar(None, pa.int64())
    return {"n": pa.array(n), "form": form,
            "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
            "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
            "output": pc.if_else(plain, texts, pc.if_else(pa.array(suffix_first), spm, psm)).cast(pa.string())}


def fill_in_middle(docs: DataFrame, seed: int = 1, changed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Returns row (a struct of the input's columns but text), n (units), form, prefix_chars, middle_chars and output.

    Forms: ``plain`` is the text itself, ``psm`` is ``<P>``prefix``<S>``suffix``<M>``middle, and ``spm`` begins
    with ``<S>``suffix. Texts that hold one of these marks stay plain, so every output can be restored. The
    same id and seed always give the same cuts; a null id counts as an empty one. Null texts are empty, empty
    ones stay plain, and repeated rows each get their row. Characters are code points; plain rows have null lengths.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = (docs.select(F.struct(*rest).alias("row"), F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
            .select("row", "text", draw(0).alias("one"), draw(1).alias("two"), (draw(2) % 100 >= changed_percent).alias("plain"),
                    (draw(3) % 100 < suffix_first_percent).alias("suffix_first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_slices(batch["text"].to_pylist()):
                part = batch.slice(first, len(texts))
                one, two, plain, suffix_first = (part[c].to_numpy(zero_copy_only=False) for c in ("one", "two", "plain", "suffix_first"))
                found = rearrange(part["text"].cast(pa.large_string()), (one, two), plain, suffix_first)
                yield pa.RecordBatch.from_pydict({"row": part["row"], **found})

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, "<[PSM]>")
    part = lambda k: F.get(parts, F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))
