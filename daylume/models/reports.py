"""Read and write the JSON artifacts of a saved model."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from daylume.storage import StoragePath

_log = logging.getLogger(__name__)


def save_json(spark: SparkSession, model_dir: str, name: str, content: object) -> None:
    """Write ``name.json`` to the model directory."""
    (StoragePath(spark, model_dir) / f"{name}.json").write_text(
        json.dumps(content, indent=2)
    )


def load_json(spark: SparkSession, model_dir: str, name: str) -> Any:
    """Read ``name.json`` from the model directory."""
    return json.loads((StoragePath(spark, model_dir) / f"{name}.json").read_text())


def report_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log how a model did on rows it was not trained on, and keep that as ``quality.json`` next to it."""
    _log.info("quality of the model in %s: %s", model_dir, metrics)
    save_json(spark, model_dir, "quality", metrics)
