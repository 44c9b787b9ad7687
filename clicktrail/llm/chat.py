"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from clicktrail.llm.chat_template import Pieces, compile_template

START, END = "<|im_start|>", "<|im_end|>"

#: Only the texts of the assistant are learned.
CHAT_TEMPLATE = ("{% for turn in turns %}" + START + "{{ turn.role | line }}\n"
                 "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
                 "{% else %}{{ turn.text | escape }}{% endif %}" + END + "\n{% endfor %}")


def escape(text: str) -> str:
    """No control string can come from a text: one more backslash goes between < and |."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """A role stands on a line of its own, so line breaks in it are escaped as well."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


render = compile_template(CHAT_TEMPLATE, {"escape": escape, "line": escape_line})


def read_turns(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of formatted output, however it is cut into pieces."""
    rest = ""
    for text, _ in pieces:
        rest += text
        if END not in text and END not in rest[-len(text) - len(END):]:
            continue
        while (end := rest.find(END + "\n")) >= 0:
            role, _, body = rest[len(START):end].partition("\n")
            yield unescape_line(role), unescape(body)
            rest = rest[end + len(END) + 1:]


def _summary(conversation: int, turns: Iterator[dict]) -> tuple:
    """Digests of one conversation, taken from its formatted output while that streams by."""
    sizes = {"formatted": 0, "loss": 0, "turns": 0}
    loss, all_turns = hashlib.sha256(), hashlib.sha256()

    def seen(pieces: Pieces) -> Pieces:
        for text, learned in pieces:
            sizes["formatted"] += len(text)
            if learned:
                plain = unescape(text)
                sizes["loss"] += len(plain)
                loss.update(plain.encode())
            yield text, learned

    for role, text in read_turns(seen(render(turns=turns))):
        sizes["turns"] += 1
        all_turns.update(f"{role}\n{text}\n".encode())
    return (conversation, sizes["turns"], all_turns.hexdigest(), sizes["loss"], loss.hexdigest(), sizes["formatted"])


COLUMNS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
           "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), COLUMNS.values())], names=list(COLUMNS))

    for conversation, rows in groupby(_rows(batches), key=lambda r: r[0]):
        done.append(_summary(conversation, ({"role": r[1] or "", "text": r[2] or ""} for r in rows)))
        if len(done) == 5_000:
            yield packed()
            done.clear()
    if done:
        yield packed()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(i).fill_null("").to_pylist() for i in (2, 3))
        rows = [[*render(turns=[{"role": r, "text": t}])] for r, t in zip(roles, texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(["".join(t for t, _ in row) for row in rows], pa.string()),
             pa.array(["".join(t for t, learned in row if learned) for row in rows], pa.string())],
            names=["conv_id", "turn", "formatted", "learned"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as formatted text, and the part of it that is learned.  A conversation's text is
    that of its turns in order."""
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _texts, "conv_id long, turn long, formatted string, learned string")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with sizes and digests, read back from its formatted text.

    Turns follow each other by number, then role, then text; repeated rows stay, a null role or
    text is empty.  Rows of one conversation stream through in that order, so a conversation may
    be longer than memory.
    """
    ordered = (conversations.select("conv_id", "role", "text", "turn").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    return ordered.mapInArrow(_summaries, ", ".join(f"{c} {'string' if t == pa.string() else 'long'}" for c, t in COLUMNS.items()))
