"""Chat formatting whose output can always be read back.

Turns are framed by control strings.  A rendered turn is parsed again at once;
when the parser does not return the very same role and text, control strings
inside them are escaped, until it does.  An escaped control string has one more
backslash after its first character, so escaping can always be undone.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# What stands before and after the text of each role's turns.
FRAMES = {
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", " </s>"),
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
}
# Any other role is written out between the first two.
OTHER_ROLE = ("[ROLE] ", " [/ROLE] ", " [/TURN]")

_CONTROL_ENDS = r"(/?s>|</?SYS>>|/?INST\]|/?ROLE\]|/TURN\])"
_CONTROL = re.compile(r"([<\[])(\\*)" + _CONTROL_ENDS)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL_ENDS)


class Turn(NamedTuple):
    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, with the place of each text.

    Raises ``ValueError`` where the string does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(OTHER_ROLE[0], at):
            role_start = at + len(OTHER_ROLE[0])
            role_end = formatted.index(OTHER_ROLE[1], role_start)
            role, start, close = unescape(formatted[role_start:role_end]), role_end + len(OTHER_ROLE[1]), OTHER_ROLE[2]
        else:
            role = next((role for role, frame in FRAMES.items() if formatted.startswith(frame[0], at)), None)
            if role is None:
                raise ValueError(f"no turn begins at character {at}")
            start, close = at + len(FRAMES[role][0]), FRAMES[role][1]
        end = formatted.index(close, start)
        turns.append(Turn(role, unescape(formatted[start:end]), start, end))
        at = end + len(close)
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped as far as reading it back requires."""
    written_role, written_text = role, text
    while True:
        if role in FRAMES:
            out = FRAMES[role][0] + written_text + FRAMES[role][1]
        else:
            out = OTHER_ROLE[0] + written_role + OTHER_ROLE[1] + written_text + OTHER_ROLE[2]
        try:
            if [turn[:2] for turn in parse(out)] == [(role, text)]:
                return out
        except ValueError:
            pass
        written_role, written_text = escape(written_role), escape(written_text)


def _render(roles: pd.Series, texts: pd.Series) -> pd.Series:
    return pd.Series([render(role, text) for role, text in zip(roles, texts)], dtype="object")


def _loss_spans(formatted: pd.Series) -> pd.Series:
    return formatted.map(
        lambda text: [{"start": t.start, "end": t.end} for t in parse(text) if t.role == "assistant"]
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for each conversation.

    Turns are ordered by ``turn`` (null first), then role and text.  A null
    role or text counts as empty, repeated rows are repeated turns, and rows
    without ``conv_id`` form one conversation.  ``loss_spans`` are the character
    ranges of assistant texts, on which a model is trained.  Turns are
    rendered one by one; only a conversation's own text comes together.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("rendered", pandas_udf(_render, "string")("role", "text"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "rendered")))
    formatted = F.array_join(F.transform(ordered, lambda turn: turn["rendered"]), "")
    spans = pandas_udf(_loss_spans, "array<struct<start: long, end: long>>")("formatted")
    return turns.groupBy("conv_id").agg(formatted.alias("formatted")).withColumn("loss_spans", spans)


_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss_spans):
        turns = parse(text)
        said = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        loss = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
        digest = [hashlib.sha256(part.encode()).hexdigest() for part in (said, loss)]
        rows.append((len(turns), digest[0], len(loss), digest[1], len(text)))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _DIGESTS.split(", ")])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: digests of all
    turns and of the text under the loss mask."""
    formatted = format_conversations(conversations)
    read = pandas_udf(_digests, _DIGESTS)("formatted", "loss_spans")
    return formatted.select("conv_id", read.alias("read")).select("conv_id", "read.*")
