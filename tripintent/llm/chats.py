"""Formatting conversations for training, from a declarative template.

The template names the marks around a turn, the roles whose text is learned and the order that turns
may take. A finite-state machine walks over each conversation's roles, checks that order and emits
text segments, each with a flag that says whether the loss counts there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripintent.llm.workers import ship_package

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps a state (the last role, or "begin") to the roles that may come next."""

    opens: str = "<|im_start|>"
    closes: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "begin": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's head, text and end."""
        name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
        return [(f"{self.opens}{name}\n", False), (escape(text), role in self.learned), (f"{self.closes}\n", False)]

    def parse(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        name, _, text = turn.removeprefix(self.opens).removesuffix(f"{self.closes}\n").partition("\n")
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        return unescape(name), unescape(text)


def escape(text: str) -> str:
    """Puts a backslash into every ``<|``, so a text holds no control string; one more where there are some."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of all conversations in order: conv_id, turn_no (from 0), text, loss and in_order.

    ``in_order`` is false from the first turn that the template doesn't allow there; such turns are
    formatted all the same. Turns go by turn, then role and text, nulls first; null roles and texts are
    empty, repeated rows are turns of their own, rows with a null conv_id form one conversation. Other
    columns are ignored. A conversation streams through one task in small batches, whatever its length.
    """
    ship_package(turns.sparkSession)
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, state, at, good = object(), "begin", 0, True
        for batch in batches:
            names, out = batch["conv_id"], []
            for conv, role, text in zip(names.to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist()):
                if conv != chat:
                    chat, state, at, good = conv, "begin", 0, True
                good = good and role in template.follows.get(state, ())
                out += [(conv, at, t, loss, good) for t, loss in template.segments(role, text)]
                state, at = role, at + 1
            columns = zip(*out) if out else [()] * 5
            kinds = (names.type, pa.int64(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["conv_id", "turn_no", "text", "loss", "in_order"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {key}, turn_no long, text string, loss boolean, in_order boolean")


def chat_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads formatted conversations back and sums each up in a row, to compare formats and versions.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn), loss_chars
    and loss_sha256 (of the unescaped text that the loss counts on), formatted_chars and in_order.
    ``segments`` must come as ``format_chats`` returns them: a conversation's rows together and in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        chat, done, kinds = None, [], None

        def close() -> None:
            done.append((chat["id"], chat["turns"], chat["all"].hexdigest(), chat["chars"], chat["loss"].hexdigest(),
                         chat["size"], chat["good"]))

        def give() -> pa.RecordBatch:
            arrays = [pa.array(c, k) for c, k in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            kinds = (batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            for conv, text, loss, good in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss", "in_order"))):
                if chat is None or conv != chat["id"]:
                    if chat is not None:
                        close()
                    chat = {"id": conv, "turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "size": 0, "turn": ""}
                chat["turn"] += text
                chat["size"] += len(text)
                chat["good"] = good
                if loss:
                    plain = unescape(text)
                    chat["chars"] += len(plain)
                    chat["loss"].update(plain.encode())
                if chat["turn"].endswith(f"{template.closes}\n"):
                    chat["all"].update("{}\n{}\n".format(*template.parse(chat["turn"])).encode())
                    chat["turns"], chat["turn"] = chat["turns"] + 1, ""
            if done:
                yield give()
        if chat is not None:
            close()
            yield give()

    key = segments.schema["conv_id"].dataType.simpleString()
    return segments.mapInArrow(run, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long, in_order boolean")
