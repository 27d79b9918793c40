"""Token counts per document, for budgets and length limits.

Most words of a text are whole entries of the vocabulary. ``whole_tokens`` proves once, with the
library itself, which vocabulary strings encode alone as exactly one token; a word of that kind
counts 1 by a look-up, and only the other words go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.encode import WordEncoder, encoder, in_slices, load_definition
from tripintent.llm.workers import ship_package

_tables: dict[int, "TokenCounter"] = {}


def whole_tokens(enc: WordEncoder) -> list[str]:
    """Words, as ``WordEncoder.split_words`` gives them, that the tokenizer encodes as one token."""
    if enc.kind == "whole":
        return []
    names = [enc.tokenizer.decode([i]) for i in range(enc.tokenizer.get_vocab_size())]
    # A word has lost the space before it, so only entries that hold that space can stand for one.
    words = {n[1:] if enc.kind == "glued" else n.strip() for n in names if enc.kind != "glued" or n[:1] == " "}
    words = {w for w in words if w and not any(c.isspace() for c in w)}
    names, _, size = enc.encode_words(words)
    return [w for w, n in zip(names, size.tolist()) if n == 1]


class TokenCounter:
    """Counts tokens: one for each word that is a whole token, and only the others by the tokenizer's merges."""

    def __init__(self, enc: WordEncoder):
        self.enc, self.whole = enc, pa.array(whole_tokens(enc), pa.large_string())

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if self.enc.kind == "whole" or not texts:
            return [len(x) // self.enc.dtype.itemsize for x in self.enc.encode(texts)]
        words, count, heads = self.enc.split_words(texts)
        coded = words.dictionary_encode()
        merged = pc.invert(pc.is_in(coded.dictionary, value_set=self.whole))
        size = np.ones(len(coded.dictionary), np.int64)
        size[merged.to_numpy(zero_copy_only=False)] = self.enc.word_ids(coded.dictionary.filter(merged))[1]
        ends = np.append(0, np.cumsum(size[coded.indices.to_numpy()]))[np.append(0, np.cumsum(count))]
        first = [len(e.ids) for e in self.enc.tokenizer.encode_batch_fast(heads, add_special_tokens=False)] if heads else 0
        return (np.diff(ends) + first).tolist()


def _counter(definition: str) -> TokenCounter:
    key = hash(definition)
    if key not in _tables:
        _tables.clear()
        _tables[key] = TokenCounter(encoder(definition))
    return _tables[key]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. No tokens are added; special strings in a
    text count as the library reads them. A null or empty text has no bytes and no tokens; repeated
    rows each get their row, columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(load_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            counts = [n for _, part in in_slices(texts) for n in counter.count(part)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    key = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "text", size).mapInArrow(run, f"doc_id {key}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
