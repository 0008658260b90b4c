"""Helpers shared by the corpus operators: tables, samples and raw text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import written

__all__ = ["corpus_table", "sample_per_class", "utf8_parts", "written"]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8_parts(texts: pa.Array, most: int = 1 << 22, rows: int = 2048) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``(first row, offsets, bytes)``, a null text being empty.

    A run holds at most ``rows`` texts, and at most ``most`` bytes unless a single text is
    longer, so that arrays derived from it stay small whatever the size of the batch.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + rows, len(texts))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def sample_per_class(labelled: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each class (0 and 1), the same ones whenever it runs."""
    ordered = labelled.withColumn("__order", F.xxhash64(key))
    parts = [ordered.where(F.col(label) == value).orderBy("__order", key).limit(most) for value in (0, 1)]
    return parts[0].unionByName(parts[1]).drop("__order")
