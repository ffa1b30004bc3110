"""Formatted conversations read back exactly."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from dyad.llm import chat

# Made up for the test: pieces of control strings in any order.
PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>\n", "\n<</SYS>>", "[ROLE] ", "[/TURN]", "\\", "<", "[", " ", "ok", "é"]))
TEXT = PIECES.map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from([*chat.FRAMES]), TEXT), TEXT)))
def test_any_turns_survive_the_round_trip(turns):
    formatted = "".join(chat.render(role, text) for role, text in turns)
    assert [turn[:2] for turn in chat.parse(formatted)] == turns


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", None), (1, None, None, "first"), (None, 0, "user", "x"), (2, 0, "user", "")]
    found = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [turn[:2] for turn in chat.parse(found[1]["formatted"])] == [("", "first"), ("user", ""), ("assistant", "b </s>")]
    span = found[1]["loss_spans"][0]
    assert chat.unescape(found[1]["formatted"][span["start"] : span["end"]]) == "b </s>"
    assert set(found) == {1, 2, None}
