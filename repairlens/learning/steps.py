"""Step-level models: operation classification, duration estimation and late-entry risk.

Each model is trained on the steps before a cutoff time, then applied to and evaluated on the rest.
"""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.checks import evidence
from repairlens.checks.standard import (
    check_late_parameters,
    check_unknown_operation,
    is_diagnosis,
)
from repairlens.functions.predicates import holds
from repairlens.functions.times import timestamp_literal, seconds_between
from repairlens.learning.models import (
    ModelResult,
    fit,
    signed_log2_bucket,
    tokens,
    with_predicted_label,
    with_probability,
)
from repairlens.operators.joins import lookup, inner_join
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import STEP_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize

# Fallback expected duration when there is no training data.
DEFAULT_DURATION_SECONDS = 3_600.0


def _deduplicate_steps(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per step id; an id can appear several times, both open and closed."""
    checkin = F.min("datetime_checkin")
    checkout = F.max("datetime_checkout")
    return df.groupBy("step_id").agg(
        checkin.alias("began"),
        checkout.alias("ended"),
        seconds_between(checkin, checkout).alias("seconds"),
        *[F.max(name).alias(name) for name in ("operation", "sn_attr_code", "status")],
        *extra_aggs,
    )


def _collect_attribute_tokens(feeds: Feeds) -> DataFrame:
    """Collect one token per entered attribute for each step id."""
    attributes = feeds.entries.select(*STEP_KEY, "attribute_code").dropna().distinct()
    steps = feeds.steps.select("step_id", *STEP_KEY).distinct()
    token = F.concat(F.lit("attribute="), "attribute_code")
    return (
        inner_join(steps, attributes, STEP_KEY, find_hot_keys(feeds.steps, STEP_KEY))
        .groupBy("step_id")
        .agg(F.sort_array(F.collect_set(token)).alias("attributes"))
    )


def classify_operations(feeds: Feeds, training_end: datetime) -> ModelResult:
    """Predict each step's operation name from its entries, status and duration using naive Bayes.

    The operation code is never used as a feature.
    """
    steps = _deduplicate_steps(feeds.named_steps, F.min("opn_map").alias("known_name"))
    features = F.concat(
        tokens(status=F.upper("status"), length=signed_log2_bucket(F.col("seconds"))),
        F.coalesce("attributes", F.lit(["no entries"])),
    )
    is_training = F.isnotnull("known_name") & holds(
        F.col("began") < timestamp_literal(training_end)
    )
    features_df = materialize(
        lookup(steps, _collect_attribute_tokens(feeds), ["step_id"]).select(
            "step_id",
            "known_name",
            features.alias("tokens"),
            is_training.alias("is_training"),
        )
    )
    holdout_df = features_df.where("NOT is_training")
    train_df = features_df.where("is_training")
    predictions = materialize(
        with_predicted_label(holdout_df, train_df, "known_name").select(
            "step_id",
            "known_name",
            F.col("predicted").alias("predicted_name"),
            "confidence",
        )
    )
    is_correct = holds(F.col("known_name") == F.col("predicted_name"))
    metrics = predictions.where(F.isnotnull("known_name")).agg(
        F.count("*").alias("held_out_steps"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
    return ModelResult(predictions, metrics.first().asDict())


def propose_operation_names(feeds: Feeds, predictions: DataFrame) -> DataFrame:
    """Return the name that :func:`classify_operations` predicts most often per unknown code."""
    unlabelled = predictions.where(F.isnull("known_name"))
    unknown_codes = (
        check_unknown_operation.run(feeds).select("step_id", "operation").distinct()
    )
    votes = (
        unknown_codes.join(unlabelled, "step_id")
        .groupBy("operation", "predicted_name")
        .count()
    )
    top_prediction = F.min(F.struct(-F.col("count"), "predicted_name"))
    return votes.groupBy("operation").agg(
        top_prediction["predicted_name"].alias("proposed_name"),
        F.sum("count").alias("step_count"),
        (F.max("count") / F.sum("count")).alias("vote_share"),
    )


def score_late_entry_risk(feeds: Feeds, training_end: datetime) -> ModelResult:
    """Predict each diagnosis step's late-entry probability from features known at checkout."""
    closed = feeds.steps.where(
        is_diagnosis(feeds.rules) & F.isnotnull("datetime_checkout")
    )
    is_late = F.bool_or(holds(check_late_parameters.fails(feeds.rules))).alias(
        "is_late"
    )
    entries = evidence.step_entries.build(feeds)
    steps = _deduplicate_steps(
        lookup(closed, entries, STEP_KEY, find_hot_keys(closed, STEP_KEY)), is_late
    )
    features = tokens(
        operation=F.col("operation"),
        kind=F.col("sn_attr_code"),
        status=F.col("status"),
        hour=F.hour("ended"),
        length=F.greatest(
            signed_log2_bucket(F.col("seconds")), F.when(F.isnotnull("seconds"), -1)
        ),
    )
    is_training = (F.col("ended") < timestamp_literal(training_end)).alias(
        "is_training"
    )
    features_df = materialize(
        steps.select("step_id", "is_late", features.alias("tokens"), is_training)
    )
    predictions = with_probability(
        features_df.where(~F.col("is_training")),
        features_df.where("is_training"),
        "is_late",
        "risk",
    ).select("step_id", "is_late", "risk")

    labelled = predictions.withColumn("label", F.col("is_late").cast("double"))
    metrics = labelled.agg(
        F.count("*").alias("held_out_steps"),
        F.avg("label").alias("late_share"),
        F.avg("risk").alias("mean_risk"),
    ).first()
    has_both_classes = 0 < (metrics.late_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return ModelResult(predictions, metrics.asDict() | {"area_under_roc": auc})


def estimate_step_duration(feeds: Feeds, training_end: datetime) -> ModelResult:
    """Estimate each step's duration from its operation, unit type and check-in time.

    These effects are multiplicative, so the linear model is fitted on log duration.
    """
    steps = _deduplicate_steps(feeds.steps).where(F.isnotnull("began"))
    features = tokens(
        operation=F.upper(F.trim("operation")),
        kind=F.col("sn_attr_code"),
        hour=F.hour("began"),
        weekday=F.dayofweek("began"),
    )
    is_before_cutoff = holds(F.col("ended") < timestamp_literal(training_end)).alias(
        "is_past"
    )
    features_df = materialize(
        steps.select("step_id", "seconds", features.alias("tokens"), is_before_cutoff)
    )
    train_groups = features_df.where(F.col("is_past") & (F.col("seconds") > 0)).groupBy(
        "tokens"
    )
    model = fit(
        train_groups.agg(
            F.avg(F.log("seconds")).alias("label"), F.count("*").alias("weight")
        ),
        LinearRegression(solver="l-bfgs", regParam=0.01, weightCol="weight", tol=1e-4),
    )
    holdout_df = features_df.where(~F.col("is_past"))
    if model is None:
        expected = F.lit(DEFAULT_DURATION_SECONDS)
    else:
        holdout_df = model.transform(holdout_df)
        expected = F.exp("prediction")
    predictions = holdout_df.select(
        "step_id",
        F.col("seconds").alias("actual_seconds"),
        expected.alias("expected_seconds"),
    )
    abs_log_error = F.abs(F.log("expected_seconds") - F.log("actual_seconds"))
    metrics = predictions.where(F.col("actual_seconds") > 0).agg(
        F.count("*").alias("held_out_steps"),
        F.avg(abs_log_error).alias("mean_absolute_log_error"),
    )
    return ModelResult(predictions, metrics.first().asDict())
