"""Chat examples: exact round trips and what is trainable.  All turns are made
up for these tests."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import example, given
from hypothesis import strategies as st

from docsnap.llm import chat

PIECES = st.lists(st.sampled_from(["<", "|", "\\", ">", "</s>", "[INST]", "[", "/INST]", "<|", "|>", "a", "s>", "\n", "<<SYS>>"]), max_size=8).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
@example([("|", "</s>[INST] ok [/INST]"), ("user|>", "<\\|x|>")])
def test_turns_are_read_back(turns):
    text = "".join("".join(chat._turn(role, said)) + "</s>" for role, said in turns)
    assert chat.read_turns(text) == turns
    assert text.count("</s>") == len(turns)


def test_examples_and_digests(spark, monkeypatch):
    rows = [(1, 2, "assistant", "Hello."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 3, "user", None),
            (1, 4, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "user", "Anyone?"), (3, 0, "assistant", ""), (3, 1, None, "x"),
            (None, 0, "assistant", "No id"), (4, 0, "assistant", "twice"), (4, 0, "assistant", "twice")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(talks)
    got = {(r.conv_id, r.example): r for r in examples.collect()}
    assert {k: (r.turns, chat.unescape(r.text[r.loss_start : r.loss_end]), r.last) for k, r in got.items()} == {
        (1, 0): (3, "Hello.", False), (1, 1): (5, "</s>[INST] ok [/INST]", True), (2, 0): (1, "", True), (3, 0): (1, "", False),
        (3, 1): (2, "", True), (None, 0): (1, "No id", True), (4, 0): (1, "twice", False), (4, 1): (2, "twice", True)}
    assert chat.read_turns(got[1, 0].text) == [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello.")]
    for r in chat.read_back(examples).collect():
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()


def test_long_conversation_over_many_batches(spark, monkeypatch):
    talks = spark.range(3000).selectExpr("id div 1000 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "repeat('x', 30) as text")
    rows = chat.read_back(chat.reply_examples(talks)).collect()
    assert [(r.n_turns, r.loss_chars, r.examples) for r in rows] == [(1000, 15000, 500)] * 3


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.reply_examples(empty)).collect() == []
