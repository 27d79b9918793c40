"""Exact, fast token ids for many texts with a tokenizer of the ``tokenizers`` library.

Two families of tokenizers never merge anything across a word gap: byte-level ones, which glue a
space to the word behind it, and those that drop white space and mark word ends. Their encoding of
a text is the encoding of its words one after another. Arrow splits many texts into words and finds the
distinct ones, a table that outlives the task has the ids of those that keep coming up, only the others
go through the library, and numpy puts the ids of all words together. Any other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that more of it or the end follows; the last space before a word belongs to that word.
_LOOSE_SPACE = re.compile(r"\s(?:\s|\Z)")
_WORD_GAP = re.compile(r" (?=\S)")
#: Parts two words that are encoded together where the tokenizer drops white space.
_MARK = "\x01"
_JOINED = 256
#: A full stop or comma after a Latin letter is always a token of its own.
_TAIL = r"[A-Za-zÀ-ÖØ-öø-ɏ][,.]\z"

_ready: dict[int, "WordEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_definition(path: str) -> str:
    """The tokenizer's JSON definition (a few MB), which tasks get instead of a local path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(definition: str) -> "WordEncoder":
    """The worker's encoder for a definition; later tasks on the same worker reuse its words."""
    key = hash(definition)
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordEncoder(definition)
    return _ready[key]


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of all items of many runs, one run after another."""
    ends = np.cumsum(size)
    return np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


class IdTable:
    """Ids of words, side by side in one array. Once ``limit`` words are there, ``shrink`` keeps those used most."""

    def __init__(self, dtype: np.dtype, limit: int):
        self.limit, self.places = limit, {}
        self.ids, self.begin, self.size, self.uses = np.empty(0, dtype), *(np.empty(0, np.int64) for _ in range(3))

    def add(self, words: list[str], ids: np.ndarray, size: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.begin), len(self.begin) + len(words))))
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(size) - size)
        self.ids, self.size = np.append(self.ids, ids), np.append(self.size, size)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def shrink(self) -> None:
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:self.limit // 2])
        keep = keep[self.uses[keep] > 1]
        self.ids, self.size, self.uses = self.ids[_spread(self.begin[keep], self.size[keep])], self.size[keep], self.uses[keep] // 2
        self.begin = np.cumsum(self.size) - self.size
        names = list(self.places)
        self.places = {names[k]: i for i, k in enumerate(keep.tolist())}


class WordEncoder:
    """Encodes texts to little-endian ids, as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``limit`` bounds the words whose ids are remembered.
    """

    def __init__(self, definition: str, limit: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        self.table = IdTable(self.dtype, limit)
        self.kind = self._kind(json.loads(definition))
        tails = self._library(["", ",", "."])
        self.tail_ids, self.tail_size = np.concatenate(tails), np.array([len(x) for x in tails])
        self.tail_begin = np.cumsum(self.tail_size) - self.tail_size
        if self.kind == "glued":
            self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.opens[[i for s, i in self.tokenizer.get_vocab().items() if s[0] in "ĠĊ"]] = True
        elif self.kind == "dropped":
            mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
            self.kind, self.mark = ("dropped", mark[0]) if len(mark) == 1 else ("whole", None)

    @staticmethod
    def _kind(spec: dict) -> str:
        pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
        if (spec["model"]["type"] != "BPE" or spec["model"].get("ignore_merges") or spec.get("truncation")
                or any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            return "whole"
        if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and not norm:
            return "glued"
        steps = [s["type"] for s in norm.get("normalizers", [])]
        if (pre.get("type") == "Sequence" and pre["pretokenizers"][0].get("behavior") == "Removed"
                and set(steps) <= {"NFC", "Replace", "Lowercase"} and spec["model"]["end_of_word_suffix"]):
            return "dropped"
        return "whole"

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def split(self, text: str) -> list[str]:
        """The words of a text; each but the first has had a space before it or begins with its line break."""
        if self.kind == "whole":
            return [text]
        if self.kind == "dropped":
            return text.replace("\n", " ").split(" ")
        return _WORD_GAP.split(text) if _LOOSE_SPACE.search(text) else text.replace("\n", " \n").split(" ")

    def encode_words(self, words: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Words that aren't first in their text, in the order they were encoded in, all their ids, and how many each has."""
        plain, odd = [], []
        for w in words:
            alone = not w or (" " in w or "\n" in w[1:] if self.kind == "glued" else _MARK in w)
            (odd if alone else plain).append(w)
        groups = [plain[i:i + _JOINED] for i in range(0, len(plain), _JOINED)]
        if self.kind == "glued":
            texts = ["".join([w if w[0] == "\n" else " " + w for w in g]) for g in groups]
            odd_texts = [" " + w for w in odd]
        else:
            texts, odd_texts = [f" {_MARK} ".join(["", *g]) for g in groups], odd
        ids = np.concatenate([np.empty(0, self.dtype), *self._library(texts)])
        at = np.flatnonzero(self.opens[ids] if self.kind == "glued" else ids == self.mark)
        size = np.diff(at, append=len(ids))
        if self.kind == "dropped":
            ids, size = ids[ids != self.mark], size - 1
        if len(at) != len(plain):
            raise ValueError("the tokenizer joins or splits words in a way that isn't known")
        alone = self._library(odd_texts)
        return plain + odd, np.concatenate([ids, *alone]), np.append(size, [len(x) for x in alone]).astype(np.int64)

    def split_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, list[str]]:
        """All words of the texts, how many each text has, and the texts' beginnings that have no space before them."""
        loose = np.array([self.kind == "glued" and _LOOSE_SPACE.search(t) is not None for t in texts], bool)
        tidy = pa.array([t for t, x in zip(texts, loose) if not x], pa.large_string())
        tidy = pc.replace_substring(tidy, "\n", " \n" if self.kind == "glued" else " ")
        lists = pc.split_pattern(tidy, " ")
        slow = [self.split(t) for t, x in zip(texts, loose) if x]
        flat = pa.concat_arrays([lists.flatten(), pa.array([w for s in slow for w in s], pa.large_string())])
        size = np.zeros(len(texts), np.int64)
        size[~loose], size[loose] = lists.value_lengths().to_numpy(), [len(s) for s in slow]
        begin = np.zeros(len(texts), np.int64)
        for part, shift in ((~loose, 0), (loose, len(lists.flatten()))):
            begin[part] = np.cumsum(size[part]) - size[part] + shift
        heads = []
        if self.kind == "glued":
            heads = flat.take(pa.array(begin)).to_pylist()
            begin, size = begin + 1, size - 1
        if loose.any() or heads:
            flat = flat.take(pa.array(_spread(begin, size)))
        return flat, size, heads

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after another, and how many each has."""
        tailed = pc.match_substring_regex(words, _TAIL)
        cores = pc.if_else(tailed, pc.utf8_slice_codeunits(words, 0, -1), words)
        if self.kind == "dropped":
            cores = pc.if_else(pc.string_is_ascii(cores), pc.ascii_lower(cores), cores)
        coded = cores.dictionary_encode()
        names, table = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.table
        new = [w for w in names if w not in table.places]
        if len(table.places) + len(new) > table.limit:
            table.shrink()
            new = [w for w in names if w not in table.places]
        if new:
            table.add(*self.encode_words(new))
        places = np.fromiter(map(table.places.__getitem__, names), np.int64, len(names))
        table.uses[places] += 1
        core = places[coded.indices.to_numpy()]
        tail = np.where(tailed.to_numpy(zero_copy_only=False), np.where(pc.ends_with(words, ".").to_numpy(zero_copy_only=False), 2, 1), 0)
        begin = np.stack([table.begin[core], len(table.ids) + self.tail_begin[tail]], 1).ravel()
        size = np.stack([table.size[core], self.tail_size[tail]], 1)
        return np.append(table.ids, self.tail_ids)[_spread(begin, size.ravel())], size.sum(1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text, of the width in ``dtype``."""
        if self.kind == "whole" or not texts:
            return [x.tobytes() for x in self._library(texts)]
        words, count, heads = self.split_words(texts)
        coded = words.dictionary_encode()
        ids, size = self.word_ids(coded.dictionary)
        index = coded.indices.to_numpy()
        flat = ids[_spread((np.cumsum(size) - size)[index], size[index])]
        # Where each word's ids end gives where each text's do.
        ends = np.append(0, np.cumsum(size[index]))[np.append(0, np.cumsum(count))].tolist()
        bodies = [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]
        return [h.tobytes() + b for h, b in zip(self._library(heads), bodies)] if heads else bodies


def in_slices(texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chars`` characters (a longer text is a run of its own), with their first index."""
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > chars:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield begin, texts[begin:]
