"""Audit rows for load steps: status, row counts, rejects, timing and error details.

Every step appends one row to the audit table when it ends, including when it fails:
the failure is recorded first and then raised, so the log explains every stopped run.
A layer closes with a 'batch' row spanning its steps.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import types as T

from strata.sources.store import TableStore

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("rejects", T.LongType()),
    T.StructField("started", T.TimestampNTZType()), T.StructField("ended", T.TimestampNTZType()),
    T.StructField("error_class", T.StringType()), T.StructField("sql_state", T.StringType()),
    T.StructField("message", T.StringType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _error_details(exc: BaseException) -> tuple[str, str | None, str]:
    if isinstance(exc, PySparkException):
        return (exc.getCondition() or type(exc).__name__, exc.getSqlState(), str(exc))
    return type(exc).__name__, None, str(exc)


@dataclass
class LayerRun:
    layer: str
    started: dt.datetime = field(default_factory=_now)
    rows: int = 0
    rejects: int = 0
    failed: BaseException | None = None


class AuditLog:
    """Appends audit rows for one run (one ``run_id``) to ``<prefix>_audit.load_audit``."""

    TABLE = "load_audit"

    def __init__(self, store: TableStore, run_id: str | None = None):
        self.store = store
        self.run_id = run_id or uuid.uuid4().hex

    def _append(self, layer, table, status, rows, rejects, started, ended, exc=None):
        err = _error_details(exc) if exc is not None else (None, None, None)
        row = (self.run_id, layer, table, status, rows, rejects, started, ended, *err)
        df = self.store.spark.createDataFrame([row], AUDIT_SCHEMA)
        self.store.append(df, "audit", self.TABLE)

    def step(self, run: LayerRun, table: str, fn: Callable[[], tuple[int, int]]):
        """Run ``fn`` (returning rows written and rejects) and log its outcome."""
        started = _now()
        try:
            rows, rejects = fn()
        except BaseException as exc:
            self._append(run.layer, table, "failed", None, None, started, _now(), exc)
            run.failed = exc
            raise
        self._append(run.layer, table, "ok", rows, rejects, started, _now())
        run.rows += rows
        run.rejects += rejects
        return rows, rejects

    @contextmanager
    def batch(self, layer: str) -> Iterator[LayerRun]:
        """One load of a layer. Whatever fails inside is logged before it is raised."""
        run = LayerRun(layer)
        try:
            yield run
        except BaseException as exc:
            run.failed = exc
            raise
        finally:
            self._close(run)

    def _close(self, run: LayerRun) -> None:
        status = "failed" if run.failed is not None else "ok"
        self._append(run.layer, "batch", status, run.rows, run.rejects, run.started, _now(),
                     run.failed)

    def rows(self):
        from pyspark.sql import functions as F
        return self.store.table("audit", self.TABLE).where(F.col("run_id") == self.run_id)
