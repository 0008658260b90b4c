"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as high.

The score of two vectors is their inner product. Anchors are taken in blocks, and each block is
searched against all rows by threshold joins over inverted indexes:

* An index lists its rows under groups of dimensions. A row is left out of the last groups, from where
  the norm of the rest of its vector is too small to reach the threshold.
* Partial scores are summed group by group. A row is dropped as soon as no anchor can reach its
  threshold, even if the rest of both vectors pointed the same way.
* Pairs that are left get their exact score. Thresholds start high. They are lowered for windows that
  are not full yet, until they are or the least allowed score is reached.

A task keeps only the best rows of each window. The windows of all tasks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import written

ANCHORS = 4096  # anchors of a block; the blocks' vectors are the only broadcast data
ROWS, QUERIES = 2048, 256  # rows of an index, and anchors that search it at once
GROUP = 8  # dimensions of a group
STEPS = (0.9, 0.8, 0.65, 0.5, 0.3)  # thresholds as shares of the highest possible score
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros or cut to ``width``."""
    values, lengths = vectors.flatten().to_numpy(), np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, inside = np.zeros((len(vectors), width), np.int64), column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of what each vector has from a group of dimensions on, for every group and the end."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], GROUP), axis=1)
    return np.sqrt(np.pad(squares[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1))))


class Vectors:
    """Rows with ids, labels, and vectors in integers and floats."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, exact: np.ndarray):
        self.ids, self.labels, self.exact = ids, labels, exact
        self.values = exact.astype(np.float64)
        self.rest = rest_norms(self.values)

    def take(self, at) -> Vectors:
        part = object.__new__(Vectors)
        part.__dict__ = {name: values[at] for name, values in self.__dict__.items()}
        return part


def pairs_above(anchors: Vectors, rows: Vectors, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (anchor, row, score) whose score is at least the anchor's ``least``."""
    groups = rows.rest.shape[1] - 1
    least = least - 0.5 - 1e-9 * anchors.rest[:, 0] * rows.rest[:, 0].max()
    partial = np.zeros((len(anchors.ids), len(rows.ids)))
    end = np.full(len(rows.ids), groups)  # the first group that does not list the row
    listed, dropped = np.arange(len(rows.ids)), np.zeros(len(rows.ids), bool)
    for group in range(groups):
        undecided = rows.rest[listed, group] * anchors.rest[:, group].max() >= least.min()
        end[listed[~undecided]] = group
        listed = listed[undecided]
        part = slice(group * GROUP, (group + 1) * GROUP)
        partial[:, listed] += anchors.values[:, part] @ rows.values[listed, part].T
        open_rows = (partial[:, listed] + np.outer(anchors.rest[:, group + 1], rows.rest[listed, group + 1]) >= least[:, None]).any(axis=0)
        dropped[listed[~open_rows]] = True
        listed = listed[open_rows]
    kept = np.flatnonzero(~dropped)
    anchor, row = np.nonzero(partial[:, kept] + anchors.rest[:, end[kept]] * rows.rest[kept, end[kept]] >= least[:, None])
    return anchor, kept[row], np.einsum("ij,ij->i", anchors.exact[anchor], rows.exact[kept[row]])


class Windows:
    """The best rows of every anchor's windows: those with a score from ``low`` to ``high``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores = np.full((*low.shape, size), NONE)
        self.ids = np.zeros((*low.shape, size), np.int64)

    def search(self, anchors: Vectors, first: int, rows: Vectors, same_label: bool) -> None:
        """Take in what ``rows`` holds for ``anchors``, whose windows start at ``first``."""
        at = slice(first, first + len(anchors.ids))
        last = self.scores[at, :, -1]
        low, high = np.where(last > NONE, np.maximum(self.low[at], last), self.low[at]), self.high[at]
        highest = np.minimum(high, (anchors.rest[:, :1] * rows.rest[:, 0].max() + 1))
        is_open = low <= highest
        for step in (*STEPS, None):
            if not is_open.any():
                return
            level = low if step is None else np.where(last > NONE, low, np.maximum(low, highest * step))
            some = np.flatnonzero(is_open.any(axis=1))
            anchor, row, score = pairs_above(anchors.take(some), rows, np.where(is_open, level, np.inf)[some].min(axis=1))
            anchor = some[anchor]
            fits = (anchors.labels[anchor] == rows.labels[row]) == same_label
            fits &= anchors.ids[anchor] != rows.ids[row]
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for slot in range(self.low.shape[1]):
                inside = (score >= level[anchor, slot]) & (score <= high[anchor, slot])
                full = np.bincount(anchor[inside], minlength=len(is_open)) >= self.size
                done = is_open[:, slot] & (full | (level[:, slot] <= low[:, slot]))
                inside &= done[anchor]
                self.merge(first + anchor[inside], slot, score[inside], rows.ids[row[inside]])
                is_open[done, slot] = False

    def merge(self, anchor: np.ndarray, slot: int, score: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(anchor)
        anchor = np.concatenate([anchor, np.repeat(touched, self.size)])
        score = np.concatenate([score, self.scores[touched, slot].ravel()])
        ids = np.concatenate([ids, self.ids[touched, slot].ravel()])
        order = np.lexsort((ids, ~score, anchor))
        anchor, score, ids = anchor[order], score[order], ids[order]
        again = np.zeros(len(anchor), bool)  # repeated rows count once, free places stay
        again[1:] = (anchor[1:] == anchor[:-1]) & (score[1:] == score[:-1]) & (ids[1:] == ids[:-1]) & (score[1:] > NONE)
        anchor, score, ids = anchor[~again], score[~again], ids[~again]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        best = place < self.size
        self.scores[anchor[best], slot, place[best]], self.ids[anchor[best], slot, place[best]] = score[best], ids[best]

    def found(self, anchor_ids: np.ndarray) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > NONE)
        return pa.record_batch({"anchor_id": anchor_ids[anchor], "slot": slot.astype(np.int32),
                                "vec_id": self.ids[anchor, slot, place], "score": self.scores[anchor, slot, place]})


def best_rows(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best rows of all windows: ``anchor_id``, ``slot``, ``vec_id``, ``score`` and ``rank`` from 1."""
    lists = anchors.column("vector").combine_chunks()
    exact = matrix(lists, max(1, int(np.diff(lists.offsets.to_numpy()).max())))
    by_weight = np.argsort(-(exact.astype(np.float64) ** 2).sum(axis=0), kind="stable")  # groups that decide early come first
    ids, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, exact[:, by_weight]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, windows = Vectors(*shared.value), Windows(low, high, size)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                run = Vectors(part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                              matrix(pa.concat_arrays([part.column("vector")]), len(by_weight))[:, by_weight])
                for first in range(0, len(known.ids), QUERIES):
                    windows.search(known.take(slice(first, first + QUERIES)), first, run, same_label)
        yield windows.found(known.ids)

    found = rows.mapInArrow(search, "anchor_id bigint, slot int, vec_id bigint, score bigint").distinct()
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size), "windows")


def blocks(anchors: DataFrame, size: int) -> Iterator[pa.Table]:
    """The anchors in order of their ids, ``size`` at a time."""
    last = None
    while True:
        rest = anchors if last is None else anchors.where(F.col("vec_id") > last)
        block = rest.orderBy("vec_id").limit(size).toArrow()
        if len(block):
            yield block
        if len(block) < size:
            return
        last = block.column("vec_id")[-1].as_py()


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Components are rounded down to a multiple of
    1 / ``scale``, which makes scores exact integers; they must fit 64 bits. The positives of an
    anchor are the other rows of its label with the highest scores. The negatives of a
    positive are the highest-scoring rows of other labels that reach ``percent`` of its score but do not
    exceed it. Ties go to the smaller id, and fewer rows are returned where there are no more.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without id, label or vector, or with a component that is null or not finite, take no
    part. Shorter vectors count as filled up with zeros. Repeated rows count once; if an anchor's id has
    several rows, the smallest by label and vector is the anchor. Other columns are ignored.
    """
    component = F.col("embedding")
    finite = F.forall(component, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole]
    anchors = written(rows.where(is_anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                      .select("vec_id", "row.label", "row.vector"), "anchors")
    rows, results = rows.select(*columns), []
    for block in blocks(anchors, ANCHORS):
        shape = (len(block), 1)
        like = best_rows(rows, block, np.full(shape, -np.inf), np.full(shape, np.inf), positives, True)
        scores = np.full((len(block), positives), NONE)
        known = like.select("anchor_id", "rank", "score").toArrow()
        scores[np.searchsorted(block.column("vec_id").to_numpy(), known.column("anchor_id").to_numpy()), known.column("rank").to_numpy() - 1] = known.column("score").to_numpy()
        low = np.where(scores >= 0, -(-percent * np.maximum(scores, 0) // 100), np.inf)
        unlike = best_rows(rows, block, low, scores.astype(np.float64), negatives, False)
        results.append(unlike.select("anchor_id", (F.col("slot") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
                       .join(like.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                             ["anchor_id", "place"]))
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, results).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
