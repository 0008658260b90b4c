"""Quality scores by votes of the nearest labelled documents in a latent-semantic space.

The terms of a text are its hashed byte trigrams and, with more weight, the percentage of
words that follow themselves. Weighted term counts of the labelled sample span the latent space. Every text is
projected into it and compared with all labelled vectors, block by block. Its nearest
neighbours vote for their label with the weight of their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import sample_per_class, utf8_parts

TERMS = 2048
REPEAT_WEIGHT = 6
ROWS = 256  # texts scored at once, each against all labelled vectors


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of term counts, a row for each text."""
    for _, offsets, data in utf8_parts(texts, rows=ROWS):
        codes = data.astype(np.uint32)
        hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D))
        hashed = (hashed * np.uint32(0x27D4EB2F)) >> np.uint32(21)
        counts = np.zeros((len(offsets) - 1, TERMS + 1), np.float32)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if b - a > 2:
                counts[row, :TERMS] = np.bincount(hashed[a:b - 2], minlength=TERMS)
                words = data[a:b].tobytes().split()
                counts[row, TERMS] = round(100 * sum(map(eq, words, words[1:])) / max(len(words), 1))
        yield counts


@dataclass
class Votes:
    """Term weights, the latent axes, and the labelled vectors with their voting weights."""
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (np.log1p(counts) * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of neighbours with label 1; the overall share without any."""
        prior = float(np.average(self.labels, weights=self.shares))
        cosines = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(cosines, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 4 * self.shares[near]
        total = votes.sum(axis=1)
        return np.where(total > 1e-9, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9), prior)


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        per_class: int = 2000, dimensions: int = 48, neighbours: int = 15) -> Votes:
    """Learn from at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``key`` and ``label`` (0 or 1; other values are left out). Only this
    bounded sample reaches the driver, as term counts. Repeated labels of a document count once. If no document
    has a label, every score is 0.5, and with labels of one class only, it is that class.
    """
    known = labels.select(key, label).where(F.col(label).isin(0, 1)).dropDuplicates([key])
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row.tobytes() for block in term_counts(batch)
                            for row in np.minimum(block, 65_535).astype(np.uint16)], pa.binary())

    sample = sample_per_class(known, label, key, per_class)
    rows = (documents.select(key, text).join(F.broadcast(sample), key)
            .select(key, label, packed(F.col(text)).alias("counts")).collect())
    if not rows:
        flat = np.zeros((TERMS + 1, dimensions), np.float32)
        return Votes(flat[:, 0], flat, flat[:1], np.full(1, 0.5, np.float32), np.ones(1, np.float32), neighbours)
    rows.sort(key=lambda r: r[0])
    counts = np.stack([np.frombuffer(r.counts, np.uint16) for r in rows]).astype(np.float32)
    classes = np.array([r[1] for r in rows], np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    weights[TERMS] *= REPEAT_WEIGHT
    weighted = np.log1p(counts) * weights
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = Votes(weights, np.ascontiguousarray(axes[:, -dimensions:]), np.zeros(0), classes,
                  np.where(classes == 1, sizes.get(1, 0) / max(1, classes.sum()), sizes.get(0, 0) / max(1, (1 - classes).sum())).astype(np.float32), neighbours)
    model.vectors = model.project(counts)
    return model


def score(text: Column, model: Votes, documents: DataFrame) -> Column:
    """The quality of every text from 0 to 1; null and empty texts get the overall share of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the sample

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            blocks = [shared.value.score(counts) for counts in term_counts(batch)]
            yield pa.array(np.concatenate(blocks) if blocks else np.zeros(0), pa.float64())
    return scored(text)
