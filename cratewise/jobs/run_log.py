"""Persistent log of unattended job runs.

The log is stored outside the warehouse's versioned data, so a run is logged even if it publishes nothing.
"""

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame

from cratewise.sources.files import Folder
from cratewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOG_SCHEMA = "run string, logged_at timestamp, event string, detail string, level string, amount bigint"


class RunLog:
    """Buffered log entries for a single run. Entries below `min_level` are not persisted."""

    def __init__(self, warehouse: Warehouse, min_level: int):
        self.run = f"{dt.datetime.now(dt.UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._folder = _ensure_log_folder(warehouse)
        self._lowest_level = min_level
        self._unsaved: list[dict] = []
        self._saves = count()

    def add(
        self,
        event: str,
        amount: int | None = None,
        detail: str = "",
        level: int = logging.INFO,
    ) -> None:
        """Record an event and forward it to the standard logger."""
        log.log(
            level,
            " ".join(
                str(part) for part in (event, detail, amount) if part not in ("", None)
            ),
        )
        if level >= self._lowest_level:
            metadata = {
                "run": self.run,
                "logged_at": dt.datetime.now(dt.UTC).isoformat(),
            }
            entry = {
                "event": event,
                "detail": detail,
                "level": logging.getLevelName(level),
                "amount": amount,
            }
            self._unsaved.append(metadata | entry)

    def warn_of(self, event: str, amount: int) -> None:
        """Record a warning if `amount` is nonzero."""
        if amount:
            self.add(event, amount, level=logging.WARNING)

    def save(self) -> None:
        """Flush buffered entries to the persistent log."""
        if self._unsaved:
            lines, self._unsaved = "\n".join(map(json.dumps, self._unsaved)), []
            self._folder.create_text(f"{self.run}-{next(self._saves)}.json", lines)


def _ensure_log_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/log").create()


@contextmanager
def logged_run(warehouse: Warehouse, min_level: int = logging.INFO) -> Iterator[RunLog]:
    """Log and flush `start` on entry, then log `done` on success, or log `error` and re-raise on failure."""
    run_log = RunLog(warehouse, min_level)
    run_log.add("start")
    run_log.save()
    try:
        yield run_log
    except Exception as exc:
        message = str(exc).strip().partition("\n")[0]
        run_log.add(
            "error", detail=f"{type(exc).__name__}: {message}", level=logging.ERROR
        )
        raise
    else:
        run_log.add("done")
    finally:
        run_log.save()


def read_log(warehouse: Warehouse) -> DataFrame:
    """Read the log entries of all runs, with columns `run`, `logged_at`, `event`, `detail`, `level` and `amount`."""
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(
        _ensure_log_folder(warehouse).uri
    )
