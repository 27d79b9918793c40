"""Token ids, counts, files and packed sequences against the tokenizer library itself."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripintent.llm.encode import encoder, load_definition, tokenizer_path
from tripintent.llm.packing import pack
from tripintent.llm.token_counts import count_tokens
from tripintent.llm.token_files import read_documents, write_token_files
from tripintent.sources.storage import new_folder


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" \n\tab'sΣé,.\x1c1<|\x01", max_size=30), min_size=1, max_size=20))
def test_word_by_word_ids_equal_the_librarys(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        enc = encoder(load_definition(tokenizer_path(name)))
        assert enc.kind != "whole"
        assert [np.frombuffer(x, enc.dtype).tolist() for x in enc.encode(texts)] == library_ids(tokenizer_path(name), texts)


def test_counts(odd_docs, byte_bpe):
    rows = count_tokens(odd_docs, byte_bpe, limit=5).collect()
    texts = [r.text for r in odd_docs.collect()]
    expected = Counter((len((t or "").encode()), len(i), len(i) > 5) for t, i in zip(texts, library_ids(byte_bpe, texts)))
    assert Counter((r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == expected
    assert count_tokens(odd_docs.limit(0), byte_bpe).count() == 0


def test_token_files_read_back_in_order(spark, odd_docs, byte_bpe):
    files = write_token_files(odd_docs, byte_bpe, new_folder(spark, "test"), length=64)
    rows = sorted(read_documents(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda d: -1 if d is None else d)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    ids = library_ids(byte_bpe, [r.text for r in odd_docs.collect()])
    assert Counter(r.ids_crc32 for r in rows) == Counter(zlib.crc32(np.array([*i, 2], "<u4")) for i in ids)
    none = write_token_files(odd_docs.limit(0), byte_bpe, new_folder(spark, "test"))
    assert read_documents(spark, none).count() == 0


def test_packed_pieces_hold_every_id_once(odd_docs, word_bpe):
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in pack(odd_docs, word_bpe, window=128).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.sequence_id * 128 + r.offset - r.start].append((r.start, ids))
    for number, parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 128 or number == max(sequences)
    found = Counter(tuple(i for _, ids in sorted(parts) for i in ids) for parts in documents.values())
    assert found == Counter((*i, 2) for i in library_ids(word_bpe, [r.text for r in odd_docs.collect()]))
    assert pack(odd_docs.limit(0), word_bpe).count() == 0
