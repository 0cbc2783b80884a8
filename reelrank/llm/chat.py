"""Conversations as training text with turn markers and a loss mask, and back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.template import Compiler

#: Turns between control strings; the model learns what assistants say.
CHAT_TEMPLATE = (
    "{% for turn in turns %}"
    "{{ '<|im_start|>' + (turn.role | one_line) }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}"
    "{{ '<|im_end|>' }}\n"
    "{% endfor %}"
)
#: Characters after which a row of output is closed; long conversations take several rows.
PIECE_CHARS = 1 << 20
OUTPUT_ROWS = 1_000
PIECES = "conv_id long, piece long, formatted string, loss_spans array<struct<start: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash into everything that reads like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Escape a role, which ends at the first line break."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def from_one_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, dict[str, str]]]:
    for batch in batches:
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
            yield conv_id, {"role": role, "text": text}


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render every conversation: conv_id, piece, formatted and loss_spans.

    Takes conv_id, turn, role and text and ignores other columns.  Turns come in
    the order of turn, then role, then text, nulls first; repeated rows are
    repeated turns, a null role or text counts as empty and rows without a
    conv_id are left out.  Turns are rendered as they stream by, so memory
    holds one piece however long a conversation is.  Spans count characters
    from the start of the piece.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        run = Compiler({"escape": escape, "one_line": one_line}).compile(template)
        for conv_id, rows in groupby(_turns(batches), key=lambda row: row[0]):
            piece, size, texts, spans = 0, 0, [], []
            for text, learned in run({"turns": (turn for _, turn in rows)}):
                texts.append(text)
                if learned and text:
                    spans.append({"start": size, "end": size + len(text)})
                size += len(text)
                if size >= PIECE_CHARS:
                    yield conv_id, piece, "".join(texts), spans
                    piece, size, texts, spans = piece + 1, 0, [], []
            if texts:
                yield conv_id, piece, "".join(texts), spans

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for row in pieces(batches):
            held.append(row)
            size += len(row[2])
            if size >= PIECE_CHARS:
                yield pd.DataFrame(held, columns=["conv_id", "piece", "formatted", "loss_spans"])
                held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=["conv_id", "piece", "formatted", "loss_spans"])

    ordered = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(render, PIECES)


_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def read_turns(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns of one conversation, read back from its formatted pieces."""
    rest = ""
    for piece in pieces:
        rest += piece
        at = 0
        for turn in _TURN.finditer(rest):
            yield from_one_line(turn[1]), unescape(turn[2])
            at = turn.end()
        rest = rest[at:]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read ``format_conversations`` back and sum up each conversation: turns, learned text and length.

    turns_sha256 covers role, line break, text, line break of every turn,
    loss_sha256 all text inside the loss spans without escapes.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conv_id, pieces in groupby(rows, key=lambda row: row.conv_id):
            seen, said = hashlib.sha256(), hashlib.sha256()
            turns = learned = size = 0

            def texts() -> Iterator[str]:
                nonlocal learned, size
                for row in pieces:
                    size += len(row.formatted)
                    for span in row.loss_spans:
                        text = unescape(row.formatted[span["start"] : span["end"]])
                        learned += len(text)
                        said.update(text.encode())
                    yield row.formatted

            for role, text in read_turns(texts()):
                turns += 1
                seen.update(f"{role}\n{text}\n".encode())
            yield conv_id, turns, seen.hexdigest(), learned, said.hexdigest(), size

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batched(digests(batches), OUTPUT_ROWS):
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])

    return formatted.mapInPandas(tables, DIGESTS)
