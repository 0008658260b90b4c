"""Removal of long strings that a corpus has held before, exact to the byte.

A sparse suffix index finds them. In every string of 100 bytes one inner position is chosen
by its content alone: the one whose next 40 bytes have the smallest hash. Equal strings
choose the same position, so it is enough to index the chosen positions, about one in 30.
Neighbouring strings that choose one position form a run. The index is sorted, and then:

* a run that occurred before as a whole is a repeat as a whole;
* a run whose chosen position also occurs in a different run may repeat in part. Only these
  runs are compared string by string.

An occurrence is earlier if its document has a smaller id, or stands further ahead in the
same document. All strings are judged on the texts as given. Equal rows with one id are one
document, so they repeat nothing of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.near_copies import BASE, BYTES, mixed
from strata.llm.shared import utf8_parts, written

LENGTH, SEED = 100, 40
GROUP = 20_000
CODES = BYTES.copy()
CODES[65:91] = mixed(BYTES[65:91] + np.uint64(1))  # case matters here


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every string of ``size`` bytes, from the hashes of its halves."""
    found, width, step, power = None, 0, 1, CODES[data]
    while True:
        if size & step:
            if found is None:
                found = power
            else:
                n = max(0, len(data) - width - step + 1)
                found = found[:n] * np.uint64(pow(int(BASE), step, 1 << 64)) + power[width:width + n]
            width += step
        if 2 * step > size:
            return mixed(found)
        n = max(0, len(power) - step)
        power = power[:n] * np.uint64(pow(int(BASE), step, 1 << 64)) + power[step:step + n]
        step *= 2


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of strings that choose one position: text number, start in it, size, position and run hashes.

    Runs that occurred before in the same text need no index. They come as merged spans of
    negative size.
    """
    names = ("text", "start", "size", "anchor", "run")
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in names}
    strings, seeds, half = rolling(data, LENGTH), rolling(data, SEED), np.uint64(32)
    place = smallest(seeds >> half << half | np.arange(len(seeds), dtype=np.uint64), LENGTH - SEED + 1) & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(strings)]
    inside = np.arange(len(strings)) + LENGTH <= offsets[1:][text]
    new = np.ones(len(strings), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(strings))
    first, size = first[inside[first]], size[inside[first]]
    # a run has 61 strings at most, so its first and last string tell all of its bytes
    anchor = seeds[place[first].astype(np.int64)]
    run = mixed(mixed(strings[first] * BASE + strings[first + size - 1]) + anchor + size.astype(np.uint64))
    text = text[first]
    order = np.lexsort((run, text))
    again = np.zeros(len(run), bool)
    again[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    ends = first + size
    begins = again.copy()
    begins[1:] &= ~(again[:-1] & (first[1:] == ends[:-1]) & (text[1:] == text[:-1]))
    begins = np.flatnonzero(begins)
    stops = again.copy()
    stops[:-1] &= ~(again[1:] & (first[1:] == ends[:-1]) & (text[1:] == text[:-1]))
    size[begins] = first[begins] - ends[stops]
    anchor[begins] = run[begins] = mixed(anchor[begins] + first[begins].astype(np.uint64))
    keep = ~again
    keep[begins] = True
    text, first, size, anchor, run = (x[keep] for x in (text, first, size, anchor, run))
    return dict(zip(names, (text, first - offsets[text], size, anchor.view(np.int64), run.view(np.int64))))


def index_runs(documents: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in utf8_parts(batch.column("text"), 1 << 20):
                found = runs_of(data, offsets)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row + found["text"])), "anchor": found["anchor"], "run": found["run"],
                    "start": found["start"], "size": found["size"].astype(np.int32)})
    return documents.mapInArrow(index, "doc_id bigint, anchor bigint, run bigint, start bigint, size int")


def open_strings(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """The hashes of all strings in ``runs``, together by their chosen position.

    Strings with a very common position are dealt out by their hash, so a group stays small.
    """
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in utf8_parts(batch.column("text"), 1 << 20):
                hashes, out = rolling(data, LENGTH).view(np.int64) if len(data) >= LENGTH else None, {k: [] for k in ("anchor", "part", "doc_id", "starts", "hashes")}
                ids, lists = (batch.column(c).slice(row, len(offsets) - 1) for c in ("doc_id", "runs"))
                for base, key, found in zip(offsets.tolist(), ids.to_pylist(), lists.to_pylist()):
                    for run in found:
                        start, size = run["start"], run["size"]
                        own, places = hashes[base + start:base + start + size], np.arange(start, start + size)
                        dealt = (own >> 20) % run["parts"]
                        for part in np.unique(dealt) if run["parts"] > 1 else (0,):
                            for name, value in zip(out, (run["anchor"], part, key, places[dealt == part], own[dealt == part])):
                                out[name].append(value)
                if out["doc_id"]:
                    ends = pa.array(np.cumsum([0, *map(len, out["starts"])]).astype(np.int32))
                    yield pa.record_batch({
                        "anchor": pa.array(out["anchor"], pa.int64()), "part": pa.array(out["part"], pa.int64()), "doc_id": pa.array(out["doc_id"], pa.int64()),
                        "starts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out["starts"]), pa.int64())),
                        "hashes": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(out["hashes"]), pa.int64()))})
    by_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "parts")).alias("runs"))
    return documents.join(by_text, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        strings, "anchor bigint, part bigint, doc_id bigint, starts array<bigint>, hashes array<bigint>")


def repeated_strings(strings: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) of the strings that occur earlier in their group."""
    def spans(anchor: np.ndarray, texts: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((starts, texts, hashes, anchor))
        texts, starts = texts[order], starts[order]
        same = (np.diff(hashes[order], prepend=0) == 0) & (np.diff(anchor[order], prepend=0) == 0)
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        again = (texts != texts[first]) | (starts != starts[first])  # a document may come in several equal rows
        texts, starts = texts[again], starts[again]
        order = np.lexsort((starts, texts))
        texts, starts = texts[order], starts[order]
        new = np.ones(len(texts), bool)
        new[1:] = (texts[1:] != texts[:-1]) | (starts[1:] > starts[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(texts))[:len(first)] - 1
        return pa.record_batch({"doc_id": texts[first], "start": starts[first], "stop": starts[last] + LENGTH})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held is not None else batch
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last group may go on
            if whole:
                yield spans(*flat(held.slice(0, whole)))
                held = held.slice(whole)
        if held is not None and len(held):
            yield spans(*flat(held))

    def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sizes = np.diff(batch.column("starts").offsets.to_numpy())
        return (*[np.repeat(batch.column(c).to_numpy(), sizes) for c in ("anchor", "doc_id")],
                *[batch.column(c).flatten().to_numpy() for c in ("starts", "hashes")])
    return (strings.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .select("anchor", "doc_id", "starts", "hashes").mapInArrow(scan, "doc_id bigint, start bigint, stop bigint"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes, as (doc_id, start, stop), covered by strings that occur earlier; spans may overlap."""
    ordered = Window.partitionBy("anchor").orderBy("run", "doc_id", "start")
    group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = written(
        index_runs(documents)
        .select("*", (F.lag("run").over(ordered).eqNullSafe(F.col("run")) | (F.col("size") < 0)).alias("again"),
                reduce(Column.__and__, [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in ("run", "doc_id", "start")]).alias("known"),  # from an equal row
                (F.first("run").over(group) != F.last("run").over(group)).alias("open"), F.count("run").over(group).alias("n"))
        .where("(again or open) and not known").select("doc_id", "anchor", "start", F.abs("size").alias("size"), "again", (1 + F.floor(F.col("n") / GROUP)).cast("int").alias("parts")), "runs")
    whole = found.where("again").select("doc_id", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("stop"))
    return whole.unionByName(repeated_strings(open_strings(documents, found.where("not again"))))


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its id, ``n_bytes``, ``removed`` (merged spans of UTF-8 bytes) and the bytes ``kept``.

    A null text counts as empty. Ids are integers, and rows with one id must have one text. ``kept`` may hold parts of
    characters where a span ends inside one; ``kept_text`` leaves those out.
    """
    documents = documents.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = written(repeated_spans(documents), "spans").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for row in range(0, len(batch), 256):
                out = []
                for raw, spans in zip(texts.slice(row, 256).to_pylist(), batch.column("spans").slice(row, 256).to_pylist()):
                    merged: list[list[int]] = []
                    for span in spans or ():
                        if merged and span["start"] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], span["stop"])
                        else:
                            merged.append([span["start"], span["stop"]])
                    ends = [0, *[x for span in merged for x in span], len(raw)]
                    out.append((len(raw), [{"start": a, "stop": b} for a, b in merged], b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))))
                size, removed, kept = zip(*out)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, 256), "n_bytes": pa.array(size, pa.int64()),
                    "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary())})
    return documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary")


def kept_text(kept: Column) -> Column:
    """Kept bytes as text, without the rest of characters that were cut."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if x is None else x.decode(errors="ignore") for x in batch.to_pylist()], pa.string())
    return text(kept)


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """Counts and a digest of what ``without_repeats`` removed and kept."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
