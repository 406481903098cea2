"""Publishing and logging of job evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillroll.sources.store import Store

log = logging.getLogger(__name__)


def report(store: Store, name: str, metrics: DataFrame) -> None:
    """Publish a small metrics table alongside the job's output and log each row."""
    for row in store.publish(name, metrics).collect():
        log.info("%s: %s", name, row.asDict())
