"""Publish a model's predictions together with their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.sources.store import TableStore

PREDICTIONS_TABLE = "predictions"
QUALITY_TABLE = "quality"

_log = logging.getLogger(__name__)


def publish_with_quality(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_path: str
) -> TableStore:
    """Write predictions, evaluate the written data, publish both tables and log the metrics."""
    store = TableStore(predictions.sparkSession, output_path)
    metrics = store.replace(
        QUALITY_TABLE, evaluate(store.replace(PREDICTIONS_TABLE, predictions))
    )
    store.publish()
    _log.info(
        "Quality of the predictions at %s: %s", output_path, metrics.first().asDict()
    )
    return store
