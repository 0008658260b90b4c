import hashlib
import os

import pytest

from strata.llm import chats

TRICKY = "\\### Assistant: </turn> ok"
# Conversations that the tests make up.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")],
    3: [("system", "Be brief."), ("user", "Hey"), ("assistant", "Yes?")],
    4: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    5: [("user", TRICKY), ("assistant", TRICKY), ("odd\nrole ###", "####\\</turn></turn>"), ("", "")],
    6: [("user", "x" * 100_000), ("assistant", "<")],
}
SCHEMA = "conv_id bigint, turn int, role string, text string, path string"


def table(spark, talks):
    rows = [(k, i, r or None, t or None, "extra") for k, turns in talks.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("max_chars", [50, 65_536])
def test_conversations_are_read_back_unchanged(spark, max_chars):
    sequences = chats.format_conversations(table(spark, TALKS), max_chars)
    back = {r.conv_id: r for r in chats.read_conversations(sequences).collect()}
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in back.items()} == TALKS
    assert {k: list(r.trained) for k, r in back.items()} == {
        k: [t for r, t in turns if r == "assistant"] for k, turns in TALKS.items()}


def test_shared_turns_are_written_once_with_positions_and_context():
    order = sorted((turns, k) for k, turns in TALKS.items() if k < 5)
    (row,) = chats.pack(((k, turns) for turns, k in order), 10_000, 100)
    assert row["text"].count("Be brief.") == 1 and row["text"].count("Hello") == 1
    for talk in row["conversations"]:
        path, at = [], talk["last_turn"]
        while at >= 0:
            path.insert(0, row["turns"][at])
            at = row["turns"][at]["parent"]
        whole = "".join(row["text"][t["start"]:t["end"]] for t in path)
        for turn in path:
            seen = "".join(row["text"][c["start"]:c["end"]] for c in turn["context"])
            assert seen == whole[:turn["position"]]


def test_many_equal_conversations_fill_several_sequences():
    rows = list(chats.pack(((k, TALKS[1]) for k in range(10)), 10_000, 4))
    assert [len(r["conversations"]) for r in rows] == [4, 4, 2]


def test_digests_of_a_table(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "conversations.parquet"))
    rows = {}
    for r in sorted(df.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        rows.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    out = chats.conversation_digests(df).collect()
    assert len(out) == len(rows)
    for r in out:
        turns = rows[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_an_empty_table_gives_no_sequences(spark):
    assert chats.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
