"""Joins with a table of values whose keys may be very unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT = 10_000


def attach(rows: DataFrame, values: DataFrame, key: str | list[str], uses: str, hot: int = HOT) -> DataFrame:
    """``rows`` inner-joined with ``values`` on ``key``, however often a key occurs in ``rows``.

    ``values`` has each key once, and ``uses`` says how many rows have it. Keys used by one row in
    ``hot`` or more are broadcast: there can't be more than ``hot`` of them. Only rows with
    other keys are shuffled, so no task gets more than a small share. ``uses`` is dropped.
    """
    total = values.agg(F.sum(uses)).first()[0] or 0
    often = F.col(uses) * hot >= total
    popular = F.broadcast(values.where(often).drop(uses))
    return (rows.join(popular, key)
            .unionByName(rows.join(F.broadcast(popular.select(key)), key, "left_anti").join(values.where(~often).drop(uses), key)))
