"""Conversations formatted as training text with a mask over what to learn.

Rows are sent to a task by conversation and sorted by turn, then rendered as a
stream: a task holds one message and one part of the output, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.chat_template import ControlStrings, Template
from tablescope.sources.tables import read_table

CONTROL = ("<s>", "</s>", "[TURN]", "[INST]", "[/INST]")
DEFAULT_TEMPLATE = (
    "<s>{% for m in messages %}[TURN]{{ m.role | escape }}[INST]"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}[/INST]{% endfor %}</s>"
)
# A conversation longer than this comes as several rows, numbered by ``part``.
PART_CHARS = 1 << 20

PARTS_SCHEMA = "conv_id bigint, part int, text string, learn array<struct<start:int,end:int>>"
READ_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _parts(template: Template, messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, list[dict]]]:
    """The formatted text in parts, each with the ranges to learn in it."""
    held, spans, size = [], [], 0
    for text, learn in template.render(messages):
        if held and size + len(text) > PART_CHARS:
            yield "".join(held), spans
            held, spans, size = [], [], 0
        if learn and text:
            spans.append({"start": size, "end": size + len(text)})
        held.append(text)
        size += len(text)
    yield "".join(held), spans


def format_conversations(
    conversations: DataFrame, template: str = DEFAULT_TEMPLATE, control: Iterable[str] = CONTROL
) -> DataFrame:
    """``conv_id``, ``part``, ``text`` and ``learn``: the ranges of text (code points) to train on.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go
    by number, null first, then by role and text; a null role or text is empty and
    repeated rows are repeated turns. The parts of one conversation are consecutive
    rows of one partition.
    """
    control = tuple(control)
    Template(template, ControlStrings(control))  # a wrong template fails here, not in a task

    def run(batches):
        compiled = Template(template, ControlStrings(control))
        out = []
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            messages = ((role or "", text or "") for _, _, role, text in rows)
            for part, (text, spans) in enumerate(_parts(compiled, messages)):
                out.append((conv_id, part, text, spans))
                if sum(len(o[2]) for o in out[-1:]) >= PART_CHARS // 2 or len(out) >= 500:
                    yield _batch(out)
                    out = []
        if out:
            yield _batch(out)

    def _batch(out):
        ids, parts, texts, spans = zip(*out, strict=True)
        columns = [pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(texts, pa.string()), pa.array(spans, _SPANS)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "text", "learn"])

    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, PARTS_SCHEMA)
    )


_TURN = re.compile(r"\[TURN\](.*?)\[INST\](.*?)\[/INST\]", re.S)


def read_formatted(parts: DataFrame) -> DataFrame:
    """Read text of the default template back: turns, what is learned, and their digests.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256``
    all text under the mask, with nothing between. Both are of the unescaped strings.
    """

    def run(batches):
        control = ControlStrings(CONTROL)
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            rest = ""
            for _, _, text, spans in rows:
                chars += len(text)
                for span in spans:
                    learned = control.unescape(text[span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                rest += text
                end = 0
                for m in _TURN.finditer(rest):
                    role, said = map(control.unescape, m.groups())
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                    end = m.end()
                rest = rest[end:]
            row = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    return parts.mapInArrow(run, READ_SCHEMA)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read the result back, one row per conversation."""
    return read_formatted(format_conversations(conversations))


def conversations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations")
