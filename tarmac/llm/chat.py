"""Chat transcripts with turn marks, reversible escaping and a loss mask.

A turn is rendered as ``<|im_start|>role`` newline text ``<|im_end|>`` newline,
and a transcript is the concatenation of its turns.  The grammar is
deterministic: ``TurnReader`` recovers the turns from any cut of the stream.

Rendering is a round trip.  Each turn is rendered plainly, parsed again and
compared with its source; where a text holds marks or something that looks
escaped, the parts do not come back identical and are escaped until they do.
Ordinary text is therefore never changed.

Turns are rendered row by row, so a conversation of any length is spread over
tasks.  Reading a transcript back walks through it in order with a constant
amount of state.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_MARK_LIKE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
_ROLE_CODE = re.compile(r"\\([\\np])")
_ROLE_CHARS = {code[1]: char for char, code in _ROLE_CODES.items()}


def escape_text(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some are already."""
    return _MARK_LIKE.sub(r"<\\\1|", text)


def unescape_text(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    return re.sub(r"[\\\n|]", lambda found: _ROLE_CODES[found[0]], role)


def unescape_role(role: str) -> str:
    return _ROLE_CODE.sub(lambda found: _ROLE_CHARS[found[1]], role)


class TurnReader:
    """Parses rendered transcripts piece by piece; pieces may end anywhere."""

    def __init__(self) -> None:
        self._rest = ""

    def feed(self, piece: str) -> Iterator[tuple[str, str]]:
        """The turns that ``piece`` completes, as (role, text)."""
        self._rest += piece
        while 0 <= (end := self._rest.find(END)) < len(self._rest) - len(END):
            turn, after, self._rest = self._rest[:end], self._rest[end + len(END)], self._rest[end + len(END) + 1:]
            role, newline, text = turn.partition("\n")
            if not role.startswith(START) or not newline or START in text or after != "\n":
                raise ValueError("the transcript does not follow the turn grammar")
            yield unescape_role(role[len(START):]), unescape_text(text)

    def close(self) -> None:
        if self._rest:
            raise ValueError("the transcript ends within a turn")


def _parse(rendered: str) -> list[tuple[str, str]] | None:
    reader = TurnReader()
    try:
        turns = list(reader.feed(rendered))
        reader.close()
    except ValueError:
        return None
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends in it."""
    for shown_role, shown_text in ((role, text), (role, escape_text(text)),
                                   (escape_role(role), escape_text(text))):
        head = f"{START}{shown_role}\n"
        rendered = f"{head}{shown_text}{END}\n"
        if _parse(rendered) == [(role, text)]:
            return rendered, len(head), len(head) + len(shown_text)
    raise AssertionError("escaped turns always come back identical")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Render every turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, turn, ``rendered``, and ``loss_start``/``loss_end``: the
    code points of ``rendered`` that a model is trained on, which is the text
    of assistant turns and empty for others.  A transcript is the
    concatenation of ``rendered`` in order of ``turn``.  A null text or role
    counts as empty; repeated rows are turns of their own; other columns are
    ignored; an empty table gives an empty result.
    """
    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            rows = [(*render_turn(role, text), role == TRAINED_ROLE)
                    for role, text in zip(roles, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([row[0] for row in rows], pa.string()),
                pa.array([row[1] if row[3] else 0 for row in rows], pa.int64()),
                pa.array([row[2] if row[3] else 0 for row in rows], pa.int64()),
            ], ["conv_id", "turn", "rendered", "loss_start", "loss_end"])

    given = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(
        render, "conv_id bigint, turn bigint, rendered string, loss_start bigint, loss_end bigint")


class _Digest:
    """What a transcript says, gathered while reading it in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.reader = conv_id, TurnReader()
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.said, self.trained = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, loss_start: int, loss_end: int) -> None:
        self.formatted_chars += len(rendered)
        for role, text in self.reader.feed(rendered):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        under_loss = unescape_text(rendered[loss_start:loss_end])
        self.loss_chars += len(under_loss)
        self.trained.update(under_loss.encode())

    def row(self) -> tuple:
        self.reader.close()
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars,
                self.trained.hexdigest(), self.formatted_chars)


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                      ("formatted_chars", pa.int64())])


def summarize_transcripts(formatted: DataFrame) -> DataFrame:
    """Read rendered transcripts back and describe each in one row.

    ``turns_sha256`` is the digest of role, newline, text, newline of every
    recovered turn; ``loss_sha256`` that of the unescaped text under the loss
    mask, ``loss_chars`` its length; ``formatted_chars`` is the length of the
    transcript.  Turns with an equal number are read in order of their text.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, rendered, start, end in zip(*(column.to_pylist() for column in batch.columns),
                                                     strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(rendered, start, end)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_SUMMARY.names, row, strict=True)) for row in done], _SUMMARY)
            done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_SUMMARY.names, current.row(), strict=True))], _SUMMARY)

    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
               .select("conv_id", "rendered", "loss_start", "loss_end"))
    return ordered.mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint")


def chat_summaries(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what their transcripts say when read back."""
    return summarize_transcripts(format_turns(conversations))
