"""Conversations as training windows with loss masks.

Windows hold whole turns within a token budget.  Running totals of turn
tokens decide where a window ends and how much history the next one repeats;
the system turn opens every window.  Only assistant turns are trained on, each
once: where it appears first.

A turn is written as ``### role:``, a line break, its text, ``</turn>`` and a
line break.  A backslash breaks up these marks inside roles and texts, so the
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)|:(?=\n)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

WINDOWS = ("conv_id long, window int, text string, new_from int, "
           "loss array<struct<begin:int,end:int>>")
_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("new_from", pa.int32()),
                    ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])


def escape(text: str) -> str:
    """Put a backslash into every mark of the template."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    head = f"{OPEN}{escape(role)}:\n"
    body = escape(text)
    return head + body + CLOSE, len(head), len(head) + len(body)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted text holds."""
    turns, at = [], 0
    while at < len(text):
        colon = text.index(":\n", at + len(OPEN))
        end = text.index(CLOSE, colon + 2)
        turns.append((unescape(text[at + len(OPEN):colon]), unescape(text[colon + 2:end])))
        at = end + len(CLOSE)
    return turns


class _Conversation:
    """Windows of one conversation, written as its turns arrive."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, int] | None = None
        self.recent: deque = deque()  # (formatted turn, total tokens before it)
        self.total = self.number = 0
        self.prefix = ""  # what the window repeats
        self.turns: list[str] = []
        self.loss: list[dict] = []
        self.length = self.spent = 0

    def add(self, role: str, text: str):
        """Take one turn; yields a window if that turn no longer fits in it."""
        turn, begin, end = write_turn(role, text)
        tokens = -(-len(turn) // 4)
        if self.turns and self.spent + tokens > self.budget:
            yield self.close()
        if not self.turns:
            self._open(tokens)
        if role == "assistant":
            self.loss.append({"begin": self.length + begin, "end": self.length + end})
        self.turns.append(turn)
        self.length += len(turn)
        self.spent += tokens
        if role == "system" and not self.total:
            self.system = (turn, tokens)
        else:
            self.recent.append((turn, self.total))
        self.total += tokens
        while self.recent and self.total - self.recent[0][1] > self.history:
            self.recent.popleft()

    def _open(self, tokens: int) -> None:
        """Begin a window with the system turn and the latest turns that leave
        room for the next one."""
        repeated = [self.system[0]] if self.system else []
        spent = self.system[1] if self.system else 0
        room = self.budget - spent - tokens
        kept = [turn for turn, before in self.recent if self.total - before <= room]
        if kept:
            spent += self.total - self.recent[len(self.recent) - len(kept)][1]
        self.prefix = "".join(repeated + kept)
        self.length, self.spent = len(self.prefix), spent

    def close(self) -> dict:
        row = {"conv_id": self.conv_id, "window": self.number, "text": self.prefix + "".join(self.turns),
               "new_from": len(self.prefix), "loss": self.loss}
        self.number += 1
        self.turns, self.loss = [], []
        return row


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), its ``text``,
    ``new_from`` (where turns begin that no earlier window holds) and ``loss``
    (begin and end of each trained text).  Positions count characters.

    Tokens are reckoned as a quarter of the characters.  A turn longer than
    the budget has a window of its own, after the system turn.  Turns are
    taken by ``turn``, equal ones by role and text; null roles and texts count
    as empty.  A conversation's rows stream through one task in order, which
    holds no more than a window at a time.
    """

    def write(batches):
        current, rows, size = None, [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        rows.append(current.close())
                    current = _Conversation(conv_id, budget, history)
                for row in current.add(role, text):
                    rows.append(row)
                size += len(text)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
        if current is not None:
            rows.append(current.close())
        yield pa.RecordBatch.from_pylist(rows, _ARROW)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                                                  for c in ("role", "text")))
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text").mapInArrow(write, WINDOWS))


def read_back(windows: DataFrame) -> DataFrame:
    """Check sums of each conversation as its windows hold it: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, line break, text, line break per
    turn), ``loss_chars`` and ``loss_sha256`` (all trained text) and
    ``formatted_chars`` (length of all windows).

    Takes windows as :func:`format_conversations` returns them, each
    conversation's together and in order.
    """

    def read(batches):
        current, rows = None, []

        def close():
            rows.append({"conv_id": current[0], "n_turns": current[1], "turns_sha256": current[2].hexdigest(),
                         "loss_chars": current[3], "loss_sha256": current[4].hexdigest(), "formatted_chars": current[5]})

        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current is not None:
                        close()
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"][row["new_from"]:]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    trained = unescape(row["text"][span["begin"]:span["end"]])
                    current[3] += len(trained)
                    current[4].update(trained.encode())
                current[5] += len(row["text"])
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
        if current is not None:
            close()
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return windows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
