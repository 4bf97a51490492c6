"""Conversations as training examples, one per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trainable.  Turns after the last reply form a
final example in which nothing is trainable, so no turn is lost.

An example is one text in which each turn reads ``<|role|>text</s>``.  Control
strings inside a role or text are escaped by a backslash after their first
character (``<\\|``), and strings that already look escaped get one more, so
the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

# Strings that mark turns here or in other common templates.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.S)
REPLY = "assistant"
EXAMPLES = "conv_id bigint, example bigint, turns bigint, text string, loss_start bigint, loss_end bigint, last boolean"
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint, examples bigint")
# Rows are handed on once they hold so many characters.
BATCH = 4_000_000


def escape(text: str) -> str:
    """The text with its control strings escaped."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return ESCAPED.sub(r"\1\2\3", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted example."""
    # A role ends at the first "|>", which escaping keeps out of roles.
    return [(unescape(role).replace("|\\>", "|>"), unescape(said)) for role, said in TURN.findall(text)]


def _turn(role: str, text: str) -> tuple[str, str]:
    return f"<|{escape(role).replace('|>', '|' + chr(92) + '>')}|>", escape(text)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


EXAMPLE_COLUMNS = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("turns", pa.int64()), ("text", pa.string()),
                             ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("last", pa.bool_())])
DIGEST_COLUMNS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("examples", pa.int64())])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples from turns sorted by conversation and turn.  Only the current
    conversation's text is held."""
    rows, size = [], 0
    current, seen, example, text, waiting = object(), 0, 0, "", None

    def release(last: bool) -> int:
        nonlocal waiting
        done, waiting = waiting, None
        if done:
            rows.append((*done, last))
        return len(done[3]) if done else 0

    for batch in batches:
        for conv_id, role, said in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if conv_id != current:
                if seen and waiting is None:
                    waiting = (current, example, seen, text, len(text), len(text))
                size += release(True)
                current, seen, example, text = conv_id, 0, 0, ""
            head, body = _turn(role or "", said or "")
            start = len(text) + len(head)
            text, seen = f"{text}{head}{body}</s>", seen + 1
            size += release(False)
            if role == REPLY:
                waiting, example = (current, example, seen, text, start, start + len(body)), example + 1
            if size > BATCH:
                yield _batch(rows, EXAMPLE_COLUMNS)
                rows, size = [], 0
    if seen and waiting is None:
        waiting = (current, example, seen, text, len(text), len(text))
    release(True)
    if rows:
        yield _batch(rows, EXAMPLE_COLUMNS)


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (conv_id, turn, role,
    text), and one for turns after the last reply.

    Returns conv_id, example (from 0), turns, text, the half-open range of
    trainable characters, and whether it is the conversation's last example.
    Turns are ordered by turn, then role and text, nulls first; null roles and
    texts count as empty, repeated rows as turns of their own, and rows without
    a conv_id as one conversation.  Examples of a conversation follow each other
    in one partition.  The size of the result grows with the square of a
    conversation's length, since each example repeats its context."""
    rows = conversations.select("conv_id", "role", "text", "turn").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(_expand, EXAMPLES)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, loss, chars, total, count = [], sha256(), 0, 0, 0
    for batch in batches:
        for r in batch.to_pylist():
            reply = unescape(r["text"][r["loss_start"] : r["loss_end"]])
            loss.update(reply.encode("utf-8", "replace"))
            chars, total, count = chars + len(reply), total + len(r["text"]), count + 1
            if r["last"]:
                turns = read_turns(r["text"])
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((r["conv_id"], len(turns), sha256(told.encode("utf-8", "replace")).hexdigest(), chars, loss.hexdigest(), total, count))
                loss, chars, total, count = sha256(), 0, 0, 0
        if rows:
            yield _batch(rows, DIGEST_COLUMNS)
            rows = []


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from the result of
    :func:`reply_examples`: the number and SHA-256 of its turns (role, line
    feed, text, line feed), the characters and SHA-256 of its trainable text,
    and the characters and number of its examples."""
    return examples.mapInArrow(_digest, DIGESTS)
