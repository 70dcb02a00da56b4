"""Conversations formatted for training, with the text to learn marked, and read back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.templates import compile_template

#: Strings that tokenizers of chat models treat as control marks.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for message in messages %}<|role|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)
#: A segment row ends at about so many characters; a long run goes on in the next row.
SEGMENT_CHARS = 50_000
SEGMENTS = "conv_id long, segment long, text string, generated boolean"
_STARTS = "|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPE, _UNESCAPE = re.compile(f"({_STARTS})"), re.compile(f"({_STARTS})\\\\")


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more where there are some already."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1", text)


def _rows(frames: Iterable[pd.DataFrame]) -> Iterator:
    for frame in frames:
        yield from frame.astype(object).where(frame.notna(), None).itertuples(index=False)


def _by_id_text(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over rows whose ``conv_id`` is text meanwhile: beside a null, pandas would
    round large numbers."""
    given = rows.withColumn("conv_id", F.col("conv_id").cast("string"))
    found = given.mapInPandas(function, schema.replace("conv_id long", "conv_id string"))
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))


def _segments(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, bool]]:
    """Join neighbouring pieces with the same mark, up to the segment length."""
    parts, length, mark = [], 0, False
    for text, generated in pieces:
        if parts and (generated != mark or length >= SEGMENT_CHARS):
            yield "".join(parts), mark
            parts, length = [], 0
        parts.append(text)
        length, mark = length + len(text), generated
    if parts:
        yield "".join(parts), mark


def _format(template: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape})
        columns, out, chars = ["conv_id", "segment", "text", "generated"], [], 0
        for conversation, turns in groupby(_rows(frames), key=lambda r: r.conv_id):
            messages = ({"role": t.role or "", "text": t.text or ""} for t in turns)
            for k, (text, generated) in enumerate(_segments(render({"messages": messages}))):
                out.append((conversation, k, text, generated))
                chars += len(text)
                if chars > 4_000_000 or len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=columns)
                    out, chars = [], 0
        yield pd.DataFrame(out, columns=columns)

    return run


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Return ``conv_id, segment, text, generated``: the segments of each formatted conversation.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. The texts of a
    conversation's segments, in order, are its formatted text; ``generated`` marks what the
    model learns to write. Turns are ordered by number, then role and text; nulls come first.
    Null roles and texts count as empty, and rows with a null id form one conversation. Turns
    stream through the template, so a very long conversation is never held in memory.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _by_id_text(ordered, _format(template), SEGMENTS)


def read_turns(segments: Iterable[tuple[str, bool]]) -> Iterator[tuple[str | None, str]]:
    """Turns ``(role, text)`` of a text in the default format, and ``(None, text)`` for each
    stretch under the generation mark, all unescaped."""
    waiting, learned = "", []
    for text, generated in segments:
        if learned and not generated:
            yield None, unescape("".join(learned))
            learned = []
        if generated:
            learned.append(text)
        waiting += text
        done = 0
        for found in TURN.finditer(waiting):
            yield unescape(found[1]), unescape(found[2])
            done = found.end()
        waiting = waiting[done:]
    if waiting or learned:
        raise ValueError("a formatted conversation ends inside a turn")


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for conversation, segments in groupby(_rows(frames), key=lambda r: r.conv_id):
        turns, loss, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "all": 0}

        def counted() -> Iterator[tuple[str, bool]]:
            for s in segments:
                counts["all"] += len(s.text)
                yield s.text, s.generated

        for role, text in read_turns(counted()):
            if role is None:
                loss.update(text.encode("utf-8", "surrogatepass"))
                counts["loss"] += len(text)
            else:
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                counts["turns"] += 1
        rows.append((conversation, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["all"]))
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    yield pd.DataFrame(rows, columns=columns)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read ``format_conversations`` back: turns, their digest, and the length and digest of
    the text to learn, per conversation. Rows must come in the order in which they were made."""
    return _by_id_text(
        formatted, _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
