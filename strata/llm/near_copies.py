"""Near-duplicate documents by min-max hashing of their word shingles.

Every hash function gives two values of a signature: the smallest and the largest hash of a
document's shingles. Bands of four values put similar documents into common buckets.
Documents of a bucket become linked only after their full shingle sets are compared, and
the links form components.

Equal sets are merged first. Then a bucket's documents are compared with the one that keeps
most company in all its buckets, which is the typical member of a group of copies. Only
documents that are still apart are compared with each other. So groups of many copies cost a
few comparisons a document, and no link between components is left out.

Documents of a bucket that are still apart may be many, such as edited copies of one text that are
just too far from it and from each other. Two of them are compared only for one of two reasons.
Either they share a shingle that the bucket's centre lacks, which is rare for separate edits. Or
they share none, and the numbers of shingles that each has in common with the centre still allow
enough similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.lookup import attach
from strata.llm.shared import utf8_parts, written

BANDS = (32, 4)  # buckets of a document, values in each
FINE_BANDS = (200, 12)
DRAW = np.random.default_rng(20_240_607)
MULTIPLIERS = DRAW.integers(1 << 62, 1 << 63, FINE_BANDS[0] * FINE_BANDS[1] // 2, np.uint64) | np.uint64(1)
BYTES = DRAW.integers(1, 1 << 63, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]  # A-Z count as a-z
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of texts that follow each other, and the number of words in each text."""
    cut = np.ones(len(data) + 1, bool)
    cut[:-1] = SPACE[data]
    inside = ~cut[:-1]
    starts = inside.copy()
    starts[1:] &= cut[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    ends = inside & cut[1:]
    last_bytes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last_bytes] = inside[last_bytes]
    last = np.flatnonzero(ends) + 1
    powers = np.cumprod(np.full(len(data) + 1, BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers[:-1])])
    back = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
    hashes = mixed((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    return hashes, np.diff(np.searchsorted(first, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Fewer words than ``width`` are one shingle."""
    words, counts = word_hashes(data, offsets)
    joined = words[:max(0, len(words) - width + 1)]
    for k in range(1, width):
        joined = mixed(joined * BASE + words[k:len(words) - width + 1 + k])
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(joined[at:at + n - width + 1]))
        elif n:
            value = np.full(1, n, np.uint64)
            for k in range(n):
                value = mixed(value * BASE + words[at + k:at + k + 1])
            out.append(value)
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """The keys of the ``bands`` buckets of each set; sets must not be empty."""
    hashes = bands * rows // 2
    sizes = np.array([len(s) for s in sets])
    values, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    signature = np.empty((2 * hashes, len(sets)), np.uint64)
    for k, multiplier in enumerate(MULTIPLIERS[:hashes]):
        hashed = values * multiplier
        signature[k] = np.minimum.reduceat(hashed, starts)
        signature[hashes + k] = np.maximum.reduceat(hashed, starts)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(sets), axis=1)
    for row in range(rows):
        keys = mixed(keys * BASE + signature[row * bands:(row + 1) * bands])
    return keys.T


def sketches(documents: DataFrame, width: int, bands: tuple[int, int] = BANDS) -> DataFrame:
    """Id, set size, a digest of the set, and bucket keys (none for texts without words)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in utf8_parts(batch.column("text"), 1 << 20):
                sets = shingle_sets(data, offsets, width)
                full = np.array([len(s) > 0 for s in sets])
                keys = band_keys([s for s in sets if len(s)], *bands) if full.any() else np.zeros((0, bands[0]), np.uint64)
                ends = np.concatenate([[0], np.cumsum(full * bands[0])]).astype(np.int32)
                digest = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                    lambda s: s.sum(dtype=np.uint64), lambda s: np.bitwise_xor.reduce(mixed(s * BASE), initial=np.uint64(0)))]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "sum": pa.array(digest[0]), "xor": pa.array(digest[1]),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))})
    return documents.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, bands array<bigint>")


def linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part, found = batch.slice(row, 256), []
                for side in ("text_a", "text_b"):
                    found.append([s for _, offsets, data in utf8_parts(part.column(side)) for s in shingle_sets(data, offsets, width)])
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*found)])
                union = np.array([len(x) + len(y) for x, y in zip(*found)]) - shared
                yield part.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def against_centres(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """For every ``doc_id`` and ``centre``: how many shingles they share, and the document's other shingles."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                own, core = [[s for _, offsets, data in utf8_parts(part.column(side)) for s in shingle_sets(data, offsets, width)]
                             for side in ("text", "core")]
                outside = [np.setdiff1d(x, y, assume_unique=True) for x, y in zip(own, core)]
                ends = np.cumsum([0, *map(len, outside)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "centre": part.column("centre"),
                    "inside": pa.array([len(x) - len(o) for x, o in zip(own, outside)], pa.int64()),
                    "outside": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(outside).view(np.int64)))})
    cores = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("core"))
    return (members.select("doc_id", "centre").join(texts, "doc_id").join(cores, "centre").select("doc_id", "centre", "text", "core")
            .mapInArrow(split, "doc_id bigint, centre bigint, inside bigint, outside array<bigint>"))


def fitting(members: DataFrame, percent: int) -> DataFrame:
    """The ``members`` that may be similar to one of another component by what both have in common with their centre.

    Two documents that share only shingles of the centre fit if each one's size is within the
    other's reach. The sizes around a centre are summed up in steps of one percent, so every
    document meets a short list instead of its neighbours.
    """
    members = members.withColumn("reach", F.expr(f"inside * {100 + percent} div {percent} - n_shingles")).where("reach > 0")
    sizes = members.groupBy("centre", F.floor(F.log("n_shingles") * 100).alias("step")).agg(
        F.min("n_shingles").alias("size"), F.max("reach").alias("reach"), F.min("component").alias("least"), F.max("component").alias("most"))
    around = sizes.groupBy("centre").agg(F.collect_list(F.struct("size", "reach", "least", "most")).alias("around"))
    fits = "exists(around, o -> o.size <= reach and o.reach >= n_shingles and (o.least != component or o.most != component))"
    return written(members.join(around, "centre").where(fits).drop("around", "reach"), "close")


def open_pairs(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` with one centre but different components that may be similar enough.

    ``members`` has ``doc_id``, ``centre``, ``component`` and ``n_shingles``.
    """
    split = written(against_centres(members, texts, width).join(members, ["doc_id", "centre"]), "crowd")
    apart = (f"x.doc_id > y.doc_id and x.component != y.component and x.centre = y.centre"
             f" and 100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")
    ids = [F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")]

    # A similar document shares at least `needed` of the shingles outside the centre, so the rarest of those is
    # followed by `needed` - 1 more common ones on both sides.
    outside = split.withColumn("shingle", F.explode("outside")).drop("outside")
    holders = outside.groupBy("centre", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    common_first = Window.partitionBy("centre", "doc_id").orderBy(F.desc("holders"), "shingle")
    needed = F.ceil(F.col("n_shingles") * percent / 100 - 1e-6) - F.col("inside")
    rare = written(outside.join(holders, ["centre", "shingle"]).withColumn("place", F.row_number().over(common_first))
                   .where(F.col("place") >= needed).drop("place", "holders"), "rare")
    most = "(least(x.inside, y.inside) + least(x.n_shingles - x.inside, y.n_shingles - y.inside))"
    sharing = rare.alias("x").join(rare.alias("y"), F.expr(
        f"x.shingle = y.shingle and {apart} and 100 * {most} >= {percent} * (x.n_shingles + y.n_shingles - {most})")).select(ids)

    # Without such a shingle, nearly all that a document has must be in the centre.
    close = fitting(split.drop("outside"), percent)
    bands = written(sketches(texts.join(close, "doc_id", "left_semi"), width, FINE_BANDS).select("doc_id", "bands"), "fine")
    fine = bands.join(close, "doc_id").withColumn("bucket", F.explode("bands")).drop("bands")
    mixed_buckets = (fine.groupBy("centre", "bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                     .where("least < most").select("centre", "bucket"))
    fine = written(fine.join(mixed_buckets, ["centre", "bucket"], "left_semi"), "fine")
    within = fine.alias("x").join(fine.alias("y"), F.expr(
        f"x.bucket = y.bucket and {apart} and 100 * least(x.inside, y.inside) >= {percent}"
        " * (x.n_shingles + y.n_shingles - least(x.inside, y.inside))")).select(ids)
    return sharing.union(within).distinct()


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union. The component is its smallest id. A document without words
    is linked with nothing. Ids are integers; repeated rows count once. The bands miss a pair at the
    threshold with a chance below one in ten million.
    """
    documents = documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    known = written(sketches(documents, width), "sketches")
    same = ["n_shingles", "sum", "xor"]
    groups = known.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = written(attach(known.select("doc_id", *same), groups.where("n > 1"), same, "n").where("doc_id > first")
                     .select("doc_id", "first").distinct(), "copies")

    keyed = known.join(copies, "doc_id", "left_anti").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = written(keyed.join(shared, "bucket"), "buckets")
    known_by = crowded.groupBy("doc_id").agg(F.sum("n").alias("company")).select(
        "doc_id", F.struct("company", (-F.col("doc_id")).alias("minus_id")).alias("rank"))
    centres = crowded.join(known_by, "doc_id").groupBy("bucket").agg(F.max("rank").alias("centre"))
    buckets = written(crowded.join(centres, "bucket").drop("n"), "buckets")
    texts = written(documents.join(buckets.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "texts")

    with_centre = lambda rows: rows.select(F.greatest("doc_id", -F.col("centre.minus_id")).alias("a"),
                                           F.least("doc_id", -F.col("centre.minus_id")).alias("b")).where("a > b").distinct()
    tested = written(with_centre(buckets.groupBy("doc_id").agg(F.max("centre").alias("centre"))), "pairs")
    found = components(linked(tested, texts, width, percent))
    joined = lambda links: components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    def apart(pairs: DataFrame) -> DataFrame:
        """Pairs of different components that have not been compared."""
        named = lambda name: found.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
        both = pairs.join(named("a"), "a", "left").join(named("b"), "b", "left")
        return (both.where("coalesce(of_a, a) != coalesce(of_b, b)").select("a", "b")
                .join(tested, ["a", "b"], "left_anti"))

    more = written(apart(with_centre(buckets)), "pairs")
    tested = tested.union(more)
    found = joined(linked(more, texts, width, percent))

    component = F.coalesce("component", "doc_id").alias("component")
    placed = lambda rows: rows.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", "n_shingles", component, (-F.col("centre.minus_id")).alias("centre"))
    mixed_buckets = (placed(buckets).groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                     .where("least < most").select("bucket"))
    members = written(placed(buckets).join(mixed_buckets, "bucket", "left_semi")
                      .select("doc_id", "centre", "component", "n_shingles").distinct(), "open")
    rest = open_pairs(members, texts, width, percent).join(tested, ["a", "b"], "left_anti")
    found = joined(linked(rest, texts, width, percent))

    first = F.coalesce("first", "doc_id")
    return (known.select("doc_id", "n_shingles").distinct().join(copies, "doc_id", "left").withColumn("first", first)
            .join(found, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
