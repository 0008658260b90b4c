"""Chat formatting with shared beginnings stored once.

Conversations that begin with the same turns form a prefix tree. Each turn of the tree is
written once, depth first, into a sequence. A turn carries the position at which it stands
in its conversations and the intervals of the sequence that hold the turns before it, so a
model trained on the sequence sees every conversation as if it stood alone.

Sequences are bounded in length. A tree that needs more room goes on in further sequences,
each of which repeats only the turns on the path that it continues.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "### ", "</turn>\n"
#: A backslash goes before these characters: control strings never occur inside a text.
CONTROL = re.compile(r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)")
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.S)

SEQUENCE = """text string,
    turns array<struct<start: int, end: int, text_start: int, text_end: int, trained: boolean,
                       position: int, parent: int, context: array<struct<start: int, end: int>>>>,
    conversations array<struct<id: bigint, last_turn: int>>"""
READ = "conv_id bigint, turns array<struct<role: string, text: string>>, trained array<string>, formatted_chars bigint"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class Sequence:
    """One sequence under construction."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []

    def add(self, role: str, text: str, parent: int) -> int:
        head, body = BEGIN + escape(role).replace("\n", "\\\n") + "\n", escape(text)
        start, size = self.length, len(head) + len(body) + len(END)
        before = self.turns[parent] if parent >= 0 else None
        context = [] if before is None else [*before["context"], {"start": before["start"], "end": before["end"]}]
        if len(context) > 1 and context[-2]["end"] == context[-1]["start"]:  # neighbours become one interval
            context[-2:] = [{"start": context[-2]["start"], "end": context[-1]["end"]}]
        self.turns.append({
            "start": start, "end": start + size, "text_start": start + len(head), "text_end": start + len(head) + len(body),
            "trained": role == "assistant", "parent": parent, "context": context,
            "position": before["position"] + before["end"] - before["start"] if before else 0})
        self.parts += head, body, END
        self.length += size
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}


def pack(conversations: Iterator[tuple[int, list[tuple[str, str]]]], max_chars: int, max_conversations: int) -> Iterator[dict]:
    """Sequences from conversations in the depth-first order of their tree."""
    sequence, path = Sequence(), []
    for key, turns in conversations:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        more = sum(len(role) + len(text) for role, text in turns[shared:])
        if sequence.conversations and (more and sequence.length + more > max_chars or len(sequence.conversations) >= max_conversations):
            yield sequence.row()
            sequence, path, shared = Sequence(), [], 0
        del path[shared:]
        for turn in turns[shared:]:
            path.append((turn, sequence.add(*turn, path[-1][1] if path else -1)))
        sequence.conversations.append({"id": key, "last_turn": path[-1][1] if path else -1})
    if sequence.conversations:
        yield sequence.row()


def format_conversations(df: DataFrame, max_chars: int = 65_536, max_conversations: int = 4_096) -> DataFrame:
    """Sequences for the conversations in ``df`` (conv_id, turn, role, text; other columns are left out).

    Turns follow their number; turns with the same number follow their role and text. A null
    text or role counts as empty. Offsets and positions count characters. Only the texts of
    the assistant are ``trained``. Conversations are sorted by the hashes of their turns, so
    any number with the same beginning, or with equal turns, spreads over many tasks.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    whole = (df.select(F.col("conv_id").cast("bigint"), "turn", blank("role"), blank("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
        for batch in batches:
            for key, turns in zip(batch.column("conv_id"), batch.column("turns")):
                yield key.as_py(), [(t["role"], t["text"]) for t in turns.as_py()]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in pack(rows(batches), max_chars, max_conversations):
            yield pa.RecordBatch.from_pylist([row], schema=layout)

    layout = to_arrow(df, SEQUENCE)
    order = ("path", "conv_id")
    return (whole.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "turns").mapInArrow(sequences, SEQUENCE))


def to_arrow(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """The conversations held by ``sequences``: their turns, the trained texts in order, and their length."""
    layout = to_arrow(sequences, READ)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence in batch.to_pylist():
                text, turns, out, last, row = sequence["text"], sequence["turns"], [], None, {}
                for conversation in sequence["conversations"]:
                    if conversation["last_turn"] != last:  # equal conversations stand side by side
                        last = at = conversation["last_turn"]
                        path = []
                        while at >= 0:
                            path.append(turns[at])
                            at = turns[at]["parent"]
                        path.reverse()
                        whole = "".join(text[t["start"]:t["end"]] for t in path)
                        row = {"turns": [{"role": unescape(m[1]), "text": unescape(m[2])} for m in TURN.finditer(whole)],
                               "trained": [unescape(text[t["text_start"]:t["text_end"]]) for t in path if t["trained"]],
                               "formatted_chars": len(whole)}
                    out.append({"conv_id": conversation["id"], **row})
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, schema=layout)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=layout)
    return sequences.mapInArrow(read, READ)


def conversation_digests(df: DataFrame) -> DataFrame:
    """What the formatted sequences say of each conversation, as counts and digests."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_conversations(format_conversations(df)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
