"""Chat formatting: exact round trips and the best paths of small reply trees. All messages are made up."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import chat

pieces = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "]", "/", " ", "\n", "a", "é", "s>", "INST]"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "a]b\\"]), pieces), max_size=6))
def test_round_trip(turns):
    text, marks = chat.formatted(turns)
    assert chat.parsed(text) == turns
    spoken = [chat.unescaped(text[a:b]) for a, b in zip(marks[::2], marks[1::2])]
    assert spoken == [t for r, t in turns if r == "assistant"]
    for _, own in turns:
        assert not any(c in chat.escaped(own) for c in chat.CONTROL)


def test_best_branches(spark):
    #      1 - 2 - 3 - 4        and a long thread, where 5 answers 2 and scores better
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 0.0), (1, 3, 2, "user", "b", 0.1), (1, 4, 3, "assistant", "c", 0.1),
            (1, 5, 2, "user", "d", 0.9), (1, 6, 77, "user", "orphan", -1.0), (None, 1, None, "user", None, None)]
    rows += [(2, i, i - 1 if i else None, "user", str(i), 1.0) for i in range(37)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    got = {}
    for r in sorted(chat.chosen_paths(messages, branches=2).collect(), key=lambda r: r.depth):
        got.setdefault((r.conv_id, r.leaf_id), []).append(r.message_id)
    assert got == {(1, 5): [1, 2, 5], (1, 4): [1, 2, 3, 4], (2, 36): list(range(37)), (None, 1): [1]}


def test_formatted_chats(spark):
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "a\\b"), (2, 0, "system", None), (2, 3, None, "x"), (2, 3, None, "x")]
    got = {r.conv_id: r for r in chat.formatted_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (2, sha("user\na\\b\nassistant\nyes </s>\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (8, sha("yes </s>"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (3, sha("system\n\n\nx\n\nx\n"), 0)
    assert chat.formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
