"""Benchmark passages inside training documents, found by rare seeds and scored by alignment.

Word n-grams of the test items are counted over all documents. Every stretch of an item
keeps its rarest n-gram as a seed, however common that is, so no part of an item goes
unwatched. Where a document contains a seed, the surrounding words are aligned with the item
by the Smith-Waterman method, which scores edited copies as well as exact ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import utf8_parts

WORD = re.compile(r"\w+")
SEED, STRETCH, SLACK = 3, 2, 8
LEAST = 6  # words; shorter phrases of an item also occur where nothing was copied


@dataclass
class Items:
    """Test items as word numbers (from 1; 0 is any word that no item has), with their seeds."""
    ids: list[int]
    words: list[np.ndarray]
    numbers: dict[str, int]
    seeds: np.ndarray  # sorted codes of n-grams
    item: np.ndarray  # for each place of a seed: the code's index, its item, its offset
    offset: np.ndarray
    first: np.ndarray  # where the places of each seed begin

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        split = [(key, WORD.findall((text or "").lower())) for key, text in rows]
        split = [(key, words) for key, words in split if len(words) >= SEED]
        numbers = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        words = [np.array([numbers[w] for w in words]) for _, words in split]
        items = cls([key for key, _ in split], words, numbers, *[np.zeros(0, np.int64)] * 4)
        codes = [items.codes(w) for w in words]
        items.place(np.concatenate([np.zeros(0, np.int64), *codes]),
                    np.repeat(np.arange(len(codes)), [len(c) for c in codes]),
                    np.concatenate([np.zeros(0, np.int64), *[np.arange(len(c)) for c in codes]]))
        return items

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A code for the n-gram at every word; -1 where it holds an unknown word."""
        size, a, b, c = len(self.numbers) + 1, words[:-2], words[1:-1], words[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, -1)

    def place(self, codes: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(codes, kind="stable")
        self.seeds, self.first = np.unique(codes[order], return_index=True)
        self.first = np.append(self.first, len(codes))
        self.item, self.offset = item[order], offset[order]

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep, of every ``STRETCH`` neighbouring n-grams of an item, the one in the fewest documents."""
        index = np.repeat(np.arange(len(self.seeds)), np.diff(self.first))
        stretch = self.offset // STRETCH
        order = np.lexsort((self.offset, counts[index], stretch, self.item))
        new = np.diff(self.item[order] * (stretch.max(initial=0) + 1) + stretch[order], prepend=-1) != 0
        kept = order[new]
        self.place(self.seeds[index[kept]], self.item[kept], self.offset[kept])

    def hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: the row and number of every word, and the positions and indices of the seeds found."""
        known = self.numbers.get
        for row, offsets, data in utf8_parts(texts):
            raw = data.tobytes()
            found = [[known(w, 0) for w in WORD.findall(raw[a:b].decode().lower())] + [0] * SEED
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            sizes = np.array([len(x) for x in found])
            words = np.fromiter((w for x in found for w in x), np.int64, int(sizes.sum()))
            codes = self.codes(words)
            index = np.minimum(np.searchsorted(self.seeds, codes), max(len(self.seeds) - 1, 0))
            at = np.flatnonzero(self.seeds[index] == codes) if len(self.seeds) else np.zeros(0, int)
            yield np.repeat(np.arange(row, row + len(sizes)), sizes), words, at, index[at]


def align(regions: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment of each pair of rows: 1 for a match, -1 for an edit."""
    steps = np.arange(items.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), items.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in regions.T:
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(items == word[:, None], 1, -1))
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # words of the item that are left out
        best = np.maximum(best, row.max(axis=1))
    return best


def best_matches(items: Items, rows: np.ndarray, words: np.ndarray, at: np.ndarray, seed: np.ndarray) -> dict[tuple[int, int], float]:
    """The similarity of every text and item that share a seed: alignment score over item length."""
    places = items.first[seed + 1] - items.first[seed]
    which = np.repeat(items.first[seed], places) + np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
    item, start = items.item[which], np.repeat(at, places) - items.offset[which]
    found = np.unique(np.column_stack([np.repeat(rows[at], places), item, start // SLACK]), axis=0)
    lengths = np.array([len(w) for w in items.words])
    found = found[np.argsort(lengths[found[:, 1]], kind="stable")]
    out: dict[tuple[int, int], float] = {}
    while len(found):
        longest = lengths[found[:1 << 12, 1]]
        take = max(1, int(np.searchsorted(longest * np.arange(1, len(longest) + 1), 1 << 20)))
        part, found = found[:take], found[take:]
        size = lengths[part[-1, 1]]
        passage = np.full((take if take < len(part) else len(part), size), -1)
        for line, k in zip(passage, part[:, 1]):
            line[:lengths[k]] = items.words[k]
        near = part[:, 2:] * SLACK - SLACK + np.arange(size + 3 * SLACK)
        inside = np.clip(near, 0, len(words) - 1)
        region = np.where((near == inside) & (rows[inside] == part[:, :1]), words[inside], 0)  # no words of neighbouring texts
        for (row, k, _), score in zip(part.tolist(), align(region, passage) / lengths[part[:, 1]]):
            out[row, k] = max(out.get((row, k), 0.0), float(score))
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               similarity: float = 0.4, block_bytes: int = 32 << 20) -> DataFrame:
    """Pairs of a document and a test item of which it holds a copy: ``key``, ``item``, ``similarity``.

    ``similarity`` is the alignment score in words over the item's length. The score must also reach ``LEAST`` words; of a
    shorter item, all words must match. Null and wordless texts match nothing, nor do items under three words. A benchmark over ``block_bytes`` is searched for in
    blocks of about that size, so what is sent to the tasks stays bounded.
    """
    texts = benchmark.select(F.col(item).cast("bigint").alias("item"), F.col(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size) // block_bytes + 1
    parts = [search(documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")),
                    texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block), similarity) for block in range(blocks)]
    return reduce(DataFrame.unionByName, parts).toDF(key, item, "similarity")


def search(documents: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    context = documents.sparkSession.sparkContext
    items = Items.of(sorted((r.item, r.text) for r in texts.where("item is not null and text is not null").collect()))
    watched = context.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(watched.value.seeds), np.int64)
        for batch in batches:
            for rows, _, at, seed in watched.value.hits(batch.column("text")):
                counts += np.bincount(np.unique(np.column_stack([rows[at], seed]), axis=0)[:, 1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"seed": pa.array(seen, pa.int64()), "n": pa.array(counts[seen], pa.int64())})

    counts = np.zeros(len(items.seeds), np.int64)
    for row in documents.select("text").mapInArrow(count, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]  # one row for each n-gram of the items at most
    items.keep_rarest(counts)
    chosen = context.broadcast(items)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(w) for w in chosen.value.words])
        needed = np.maximum(similarity, np.minimum(LEAST, lengths) / lengths)
        for batch in batches:
            for found in chosen.value.hits(batch.column("text")):
                if len(found[2]):
                    pairs = [(*pair, score) for pair, score in best_matches(chosen.value, *found).items() if score >= needed[pair[1]]]
                    yield pa.record_batch({
                        "key": batch.column("key").take(pa.array([p[0] for p in pairs], pa.int64())),
                        "item": pa.array([chosen.value.ids[p[1]] for p in pairs], pa.int64()),
                        "similarity": pa.array([p[2] for p in pairs], pa.float64())})
    return documents.mapInArrow(match, "key bigint, item bigint, similarity double")
