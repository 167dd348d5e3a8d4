"""Queries that train a model, log its held-out metrics and return its predictions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repairlens.learning import steps
from repairlens.learning.models import ModelResult
from repairlens.learning.unit_links import predict_unit_links
from repairlens.period import TRAINING_END
from repairlens.sources.feeds import Feeds

log = logging.getLogger(__name__)


def _report_and_get_predictions(model_name: str, result: ModelResult) -> DataFrame:
    log.info("Held-out scores for %s: %s", model_name, result.scores)
    return result.predictions


def learn_operation_names(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict each step's operation from its entries, to propose names for unknown codes."""
    result = steps.classify_operations(Feeds.read(spark, data_dir), training_end)
    return _report_and_get_predictions("operation names", result)


def operation_name_proposals(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Propose one mapping row per unknown operation code, with the share of steps that agree."""
    predictions = learn_operation_names(spark, data_dir, training_end=training_end)
    return steps.propose_operation_names(Feeds.read(spark, data_dir), predictions)


def learn_late_entry_risk(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Score diagnosis steps at checkout by their risk of late parameter entries."""
    result = steps.score_late_entry_risk(Feeds.read(spark, data_dir), training_end)
    return _report_and_get_predictions("late entries", result)


def learn_step_duration(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return each step's actual and expected duration, to help detect missed checkouts."""
    result = steps.estimate_step_duration(Feeds.read(spark, data_dir), training_end)
    return _report_and_get_predictions("step durations", result)


def learn_unit_links(
    spark: SparkSession, data_dir: str, *, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Link unmatched shop-floor units to portal records, even if both join keys are corrupted."""
    return _report_and_get_predictions(
        "unit links", predict_unit_links(Feeds.read(spark, data_dir), training_end)
    )
