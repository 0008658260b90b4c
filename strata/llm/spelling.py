"""Groups the spelling variants of a corpus's words: each rare word with the frequent word it is one edit away from.

Every word generates all strings that are one inserted, deleted or replaced character away. These
probe Bloom filters of the vocabulary, which every task holds: one filter for each word length,
made of 64-bit blocks so that a probe reads a single number. Only probes that a filter accepts
are shuffled. A join with the vocabulary and a comparison of the words themselves then remove what
was accepted by mistake.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.near_copies import mixed
from strata.llm.shared import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHARDS = 64  # lengths that differ by a multiple of this share a filter
BITS = 24  # filter bits for a word
FILTER_BYTES = 32 << 20  # of all filters; a larger vocabulary gets fewer bits a word, so more false probes reach the join
PROBES = 1 << 19  # edits hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters, A-Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def weights(characters: np.ndarray) -> np.ndarray:
    return mixed((characters.astype(np.uint64) + np.uint64(1)) * BASE)


def finished(sums: np.ndarray, length: int) -> np.ndarray:
    """The keys of words of one length, from the sums of their characters' weights times powers of ``BASE``."""
    return mixed(sums * BASE + np.uint64(length))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points as rows."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join(words[k] for k in at).encode("utf-32-le"), np.uint32).reshape(len(at), length)


def powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, BASE))])


def with_keys(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``n`` with a 64-bit ``key`` of the word, which its edits can be given without spelling them out."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, keys = batch.column("word").to_pylist(), np.zeros(len(batch), np.uint64)
            for at, characters in by_length(words):
                length = characters.shape[1]
                keys[at] = finished((weights(characters) * powers(length)[:-1]).sum(axis=1, dtype=np.uint64), length)
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "key": pa.array(keys.view(np.int64))})
    return vocabulary.select("word", "n").mapInArrow(add, "word string, n bigint, key bigint")


def edit_keys(characters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For words of one length: places of words, keys of strings one edit away, and the length of these strings."""
    count, length = characters.shape
    power, letters = powers(length), weights(alphabet)
    for first in range(0, count, max(1, PROBES // (length * len(alphabet)))):
        own = weights(characters[first:first + max(1, PROBES // (length * len(alphabet)))])
        before = np.concatenate([np.zeros((len(own), 1), np.uint64), np.cumsum(own * power[:-1], axis=1, dtype=np.uint64)], axis=1)
        whole, word = before[:, -1:], first + np.arange(len(own))
        yield np.repeat(word, length), finished((before[:, :-1] + (whole - before[:, 1:]) * INVERSE).ravel(), length - 1), length - 1
        step = max(1, PROBES // (len(own) * len(alphabet)))
        for start in range(0, length + 1, step):
            at = slice(start, min(start + step, length + 1))
            put = power[at, None] * letters
            shifted = before[:, at] + (whole - before[:, at]) * BASE
            yield np.repeat(word, put.size), finished((shifted[:, :, None] + put).ravel(), length + 1), length + 1
            at = slice(start, min(start + step, length))
            without = whole - own[:, at] * power[at]
            put = power[at, None] * letters
            yield np.repeat(word, put.size), finished((without[:, :, None] + put).ravel(), length), length


class Filters:
    """Bloom filters of all lengths in one array of 64-bit blocks."""

    def __init__(self, words_of_shard: np.ndarray):
        wanted = words_of_shard * BITS / 64
        self.blocks = np.ceil(wanted * min(1, FILTER_BYTES / 8 / max(1, wanted.sum()))).astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.blocks)]).astype(np.int64)
        self.bits = np.zeros(self.starts[-1], np.uint64)

    def place(self, keys: np.ndarray, shard) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and the bits that it sets there."""
        block = self.starts[shard] + ((keys >> np.uint64(32)) * self.blocks[shard] >> np.uint64(32)).astype(np.int64)
        mask = np.zeros(len(keys), np.uint64)
        for k in range(5):
            mask |= np.uint64(1) << (keys >> np.uint64(6 * k) & np.uint64(63))
        return block, mask

    def accept(self, keys: np.ndarray, length: int) -> np.ndarray:
        shard = length % SHARDS
        if not self.blocks[shard]:
            return np.zeros(len(keys), bool)
        block, mask = self.place(keys, shard)
        return self.bits[block] & mask == mask


def build_filters(vocabulary: DataFrame) -> Filters:
    """Filters of all words. Tasks set the bits and Spark joins them by block, so only the finished blocks reach the driver."""
    shard = (F.char_length("word") % SHARDS).alias("shard")
    counts = np.zeros(SHARDS, np.int64)
    for row in vocabulary.groupBy(shard).count().collect():
        counts[row["shard"]] = row["count"]
    filters = Filters(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, mask = filters.place(batch.column("key").to_numpy().view(np.uint64), batch.column("shard").to_numpy())
            yield pa.record_batch({"block": block, "mask": mask.view(np.int64)})
    blocks = vocabulary.select("key", shard).mapInArrow(place, "block bigint, mask bigint").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filters.bits[blocks.column("block").to_numpy()] = blocks.column("mask").to_numpy().view(np.uint64)
    return filters


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every ``word`` with each ``near`` word one edit away, and the counts ``n`` and ``near_n`` of both."""
    spark = vocabulary.sparkSession
    characters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = np.array([ord(r["c"]) for r in characters if r["c"]], np.uint32)
    filters = spark.sparkContext.broadcast(build_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("key").to_numpy()
            for at, letters in by_length(batch.column("word").to_pylist()):
                for word, keys, length in edit_keys(letters, alphabet):
                    found = filters.value.accept(keys, length)
                    pairs = np.unique(np.stack([own[at[word[found]]], keys[found].view(np.int64)], axis=1), axis=0)
                    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                    if len(pairs):
                        yield pa.record_batch({"key": pairs[:, 0].copy(), "near_key": pairs[:, 1].copy()})

    # Few bytes, but much work: the words are spread over all tasks.
    spread = vocabulary.select("word", "key").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    near = vocabulary.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (spread.mapInArrow(probe, "key bigint, near_key bigint").join(near, "near_key").distinct().join(vocabulary, "key")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` where following ``form`` from word to word ends. Each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.select("word", "root").join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame, length: int = 6, uses: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of ``words`` (one row for each use, column ``word``) with its spelling variants.

    Words have at least ``length`` characters and ``uses`` uses; null is no word. Two are near if one insertion, deletion or
    replacement of a character turns one into the other. A word's ``form`` is its most used near word (ties: the
    first in code-point order), if that has at least ``ratio`` times its uses, and else null. ``ratio`` must be over 1.

    Returns ``word``, ``form``, ``root`` (the end of the chain of forms, or the word itself), ``n`` (uses), ``n_near``
    (number of near words) and ``form_n`` (uses of the form). Other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could lead in a circle")
    vocabulary = words.where(F.char_length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= uses)
    vocabulary = written(with_keys(vocabulary), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_pairs(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    near = written(near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "near")
    roots = last_forms(near.where("form is not null"))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
