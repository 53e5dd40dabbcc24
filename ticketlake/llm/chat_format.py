"""Training examples from conversations: one per assistant turn, only its reply trainable."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END, ASSISTANT = "<|im_start|>", "<|im_end|>", "assistant"
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, examples long"
)
BATCH_CHARS = 4 << 20
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Keep a text from holding control strings: each ``<|`` gains a backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _name(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One example for every assistant turn, with all turns before it as context.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  ``text[loss_start:loss_end]`` is the reply, the only trainable
    part.  Turns after the last reply (and conversations without one) give a
    final example with an empty trainable part, so the output loses no turn.

    Null texts and roles are empty.  Rows of one conversation come in order of
    turn, then role and text; repeated rows are turns of their own, and rows
    without a conv_id form one conversation.  Turns stream through a task, so
    memory holds one conversation's text and not its examples.
    """
    rows = conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_expand, EXAMPLES)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    out, held = [], 0
    conv, text, number, pending = None, "", 0, False

    def turns():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)
        yield None

    begun = False
    for row in turns():
        if begun and (row is None or row[0] != conv):
            if pending:
                out.append((conv, number, text, len(text), len(text)))
                held += len(text)
            text, number, pending = "", 0, False
        if row is not None:
            begun, conv = True, row[0]
            role, said = row[1] or "", escape(row[2] or "")
            text += f"{START}{_name(role)}\n"
            start = len(text)
            text += f"{said}{END}\n"
            pending = role != ASSISTANT
            if not pending:
                out.append((conv, number, text, start, start + len(said)))
                held += len(text)
                number += 1
        if out and (row is None or held > BATCH_CHARS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema
            )
            out, held = [], 0


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text, as they were before formatting."""
    return [(_role(name), unescape(said)) for name, said in _TURN.findall(text)]


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Takes the output of ``prefix_examples`` as it comes, a conversation's
    examples in order and together.  Per conversation: the number of turns, a
    digest of all roles and texts, length and digest of the trainable texts in
    order, and the characters of all its examples.
    """
    return examples.mapInArrow(_digest, DIGESTS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in DIGESTS.split(", ")]
    conv, begun, last = None, False, ""
    loss, loss_chars, chars, examples = hashlib.sha256(), 0, 0, 0

    def closed():
        said = read_turns(last)
        whole = hashlib.sha256()
        for role, text in said:
            whole.update(f"{role}\n{text}\n".encode())
        return conv, len(said), whole.hexdigest(), loss_chars, loss.hexdigest(), chars, examples

    for batch in batches:
        out = []
        for key, text, start, end in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end")), strict=True
        ):
            if begun and key != conv:
                out.append(closed())
                loss, loss_chars, chars, examples = hashlib.sha256(), 0, 0, 0
            begun, conv, last = True, key, text
            reply = unescape(text[start:end])
            loss.update(reply.encode())
            loss_chars, chars, examples = loss_chars + len(reply), chars + len(text), examples + 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)
    if begun:
        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(closed(), kinds)], names)
