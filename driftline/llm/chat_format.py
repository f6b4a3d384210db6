"""Rebuild conversations from their event log and render them for training.

The log of a conversation is folded in sequence order: complete messages,
streamed deltas, edits and regenerations give the final messages, which are
rendered with a template that can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Control strings of this template and of common others.  Inside texts they
# get a backslash after their first character, and one more if they have some.
_CONTROL = r"(\|(?:turn|text|end)\||/?s>|/?INST\]|<?/?SYS>>|\|im_(?:start|end)\|>|\|endoftext\|>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|(.*?)<\|text\|(.*?)<\|end\|", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the code point ranges that count for
    the loss: the texts of the assistant."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head, body = f"<|turn|{escape(role)}<|text|", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|"]
        at += len(head) + len(body) + len("<|end|")
    return "".join(parts), mask


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) messages of a formatted conversation."""
    return ((unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted))


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Final messages of one conversation's events, which come in order.

    ``message`` adds a complete message; ``delta`` appends to the last
    message if that is a streamed one of the same role, else it opens one;
    ``edit`` replaces the text of message number ``target``; ``regenerate``
    takes back message number ``target`` and all after it.  An unknown
    target changes nothing; an unknown event counts as a message.
    """
    messages: list[tuple[str, list[str], bool]] = []
    for e in events:
        kind, role, text, target = e["event"], e["role"] or "", e["text"] or "", e["target"]
        known = target is not None and 0 <= target < len(messages)
        if kind == "delta":
            if not (messages and messages[-1][2] and messages[-1][0] == role):
                messages.append((role, [], True))
            messages[-1][1].append(text)
        elif kind == "edit":
            if known:
                messages[target] = (messages[target][0], [text], False)
        elif kind == "regenerate":
            if known:
                del messages[target:]
        else:
            messages.append((role, [text], False))
    return [(role, "".join(texts)) for role, texts, _ in messages]


def format_conversations(events: DataFrame, *, conversation: str = "conv_id", sequence: str = "turn", role: str = "role",
                         text: str = "text", event: str | None = None, target: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``
    (code point ranges, end exclusive, in ``formatted``).

    Without an ``event`` column every row is a complete message.  Rows of one
    conversation are sorted by sequence, then by role and text where that
    ties; repeated rows count each.  Null roles and texts are empty, a null
    sequence comes first, and rows without a conversation id form one
    conversation.  Other columns are ignored.

    Spark sorts the log, spilling as needed; a task then streams through it
    and holds one conversation at a time.
    """
    log = events.select(F.col(conversation).alias("conv_id"), F.col(sequence).alias("sequence"), F.col(role).alias("role"),
                        F.col(text).alias("text"), (F.col(event) if event else F.lit("message")).alias("event"),
                        (F.col(target) if target else F.lit(None)).cast("int").alias("target"))
    kind = dict(log.dtypes)["conv_id"]

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            out, mask = render(fold(own))
            spans = [{"start": a, "end": b} for a, b in mask]
            return pa.RecordBatch.from_arrays(
                [pa.array([key], schema.field("conv_id").type), pa.array([out]),
                 pa.array([spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["conv_id", "formatted", "loss_mask"])

        own, key, schema = [], None, None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                if own and row["conv_id"] != key:
                    yield finish()
                    own = []
                key = row["conv_id"]
                own.append(row)
        if own:
            yield finish()

    return (log.repartition("conv_id").sortWithinPartitions("conv_id", "sequence", "role", "text")
            .mapInArrow(formatted, f"conv_id {kind}, formatted string, loss_mask array<struct<start: int, end: int>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: number of turns,
    a digest of roles and texts, and length and digest of the text that
    counts for the loss."""
    kind = dict(formatted.dtypes)["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns = list(read_back(r["formatted"]))
                loss = "".join(unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_mask"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(r["formatted"])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, types)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
