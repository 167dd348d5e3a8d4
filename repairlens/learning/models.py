"""Shared model utilities: feature tokens such as ``hour=5``, training and held-out metrics."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.operators.joins import lookup, join_small_summary
from repairlens.operators.skew import find_hot_keys
from repairlens.storage.scratch import materialize

# CountVectorizer drops the rarest tokens beyond vocabSize, so make it effectively unlimited.
_MAX_VOCAB_SIZE = 2**31 - 1


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    scores: Mapping[str, float | None]


def tokens(**features: Column) -> Column:
    """Build one ``name=value`` token per feature; a null value yields only the name."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def signed_log2_bucket(value: Column) -> Column:
    """Bucket a value on a signed log2 scale: 0 -> 0, 1 -> 1, -3 -> -2 and 3,600 -> 12."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")


def fit(weighted_df: DataFrame, *estimators: Estimator) -> PipelineModel | None:
    """Fit a pipeline on rows with ``tokens`` and ``weight``; return None if the input is empty.

    Callers aggregate identical examples into one weighted row, so the full dataset is scanned once
    regardless of the number of solver iterations.
    """
    train_df = materialize(weighted_df)
    if train_df.isEmpty():
        return None
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", binary=True, vocabSize=_MAX_VOCAB_SIZE
    )
    return Pipeline(stages=[vectorizer, *estimators]).fit(train_df)


def with_probability(
    df: DataFrame, train_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the logistic regression probability of ``label_col``, or 0.5 without training data."""
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = train_df.groupBy("tokens", label).agg(F.count("*").alias("weight"))
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-3,
        standardization=False,
        tol=1e-4,
    )
    model = fit(weighted_df, regression)
    if model is None:
        return df.withColumn(output_col, F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def _fit_naive_bayes(
    train_df: DataFrame, label_col: str, smoothing: float
) -> DataFrame:
    """Compute the log-score contribution of each observed ``label`` and ``token`` pair.

    A null sentinel token is appended to every example. Its output row holds the label's intercept
    (the score when all tokens are absent) and, in ``unseen``, the contribution of any vocabulary
    token never observed with that label.
    """
    exploded_tokens = F.explode(F.array_append(F.array_distinct("tokens"), None)).alias(
        "token"
    )
    counts = materialize(
        train_df.select(F.col(label_col).alias("label"), exploded_tokens)
        .groupBy("label", "token")
        .count()
    )
    vocab_size = counts.agg(F.count_distinct("token")).first()[0]
    class_sizes = counts.where(F.isnull("token")).select(
        "label", F.col("count").alias("size")
    )
    count, class_size = F.col("count"), F.col("size")

    def log_prob_absent(token_count: Column | int) -> Column:
        return F.log(
            (class_size - token_count + smoothing) / (class_size + 2 * smoothing)
        )

    def log_odds(token_count: Column | int) -> Column:
        return F.log((token_count + smoothing) / (class_size - token_count + smoothing))

    joined = join_small_summary(counts, class_sizes, ["label"])
    is_token = F.isnotnull("token")
    correction = F.sum(
        F.when(is_token, log_prob_absent(count) - log_prob_absent(0)).otherwise(0)
    )
    intercepts = joined.groupBy("label", "size").agg(
        (F.log(class_size) + vocab_size * log_prob_absent(0) + correction).alias(
            "term"
        ),
        log_odds(0).alias("unseen"),
    )
    token_weights = joined.where(is_token).withColumn(
        "term", log_odds(count) - log_odds(0)
    )
    return token_weights.unionByName(intercepts, allowMissingColumns=True).drop(
        "count", "size"
    )


def with_predicted_label(
    df: DataFrame, train_df: DataFrame, label_col: str, smoothing: float = 0.1
) -> DataFrame:
    """Add each row's ``predicted`` label and its ``confidence`` using Bernoulli naive Bayes.

    The model is a table derived from counts and applied with a join, so it supports any number of
    tokens and labels. Without training data the label is null and the confidence is 0. Ties go to
    the label that sorts first.
    """
    distinct_features = df.select("tokens").distinct()
    exploded_features = distinct_features.withColumn(
        "token", F.explode(F.array_append(F.array_distinct("tokens"), None))
    )
    terms = materialize(_fit_naive_bayes(train_df, label_col, smoothing))
    vocabulary = (
        terms.select("token").dropna().distinct().withColumn("is_known", F.lit(True))
    )
    model_table = terms.unionByName(vocabulary, allowMissingColumns=True)
    grouped = join_small_summary(exploded_features, model_table, ["token"]).groupBy(
        "tokens", "label"
    )
    partial_score = F.struct(
        "label", F.sum("term").alias("term"), F.max("unseen").alias("unseen")
    )
    label_scores = (
        grouped.agg(partial_score.alias("standing"), F.count("is_known").alias("known"))
        .groupBy("tokens")
        .agg(
            F.collect_list(F.when(F.isnotnull("label"), F.col("standing"))).alias(
                "standings"
            ),
            F.sum("known").alias("known"),
        )
    )

    def compute_loss(label_score: Column) -> Column:
        score = F.round(label_score["term"] + F.col("known") * label_score["unseen"], 9)
        return F.struct((-score).alias("loss"), label_score["label"].alias("label"))

    scored = label_scores.withColumn("losses", F.transform("standings", compute_loss))
    scored = scored.withColumn("best", F.array_min("losses"))
    softmax_denominator = F.aggregate(
        "losses", F.lit(0.0), lambda acc, x: acc + F.exp(F.col("best.loss") - x["loss"])
    )
    predictions = scored.select(
        "tokens",
        F.col("best.label").alias("predicted"),
        softmax_denominator.alias("odds"),
    )
    with_predictions = lookup(
        df, predictions, ["tokens"], find_hot_keys(df, ["tokens"])
    )
    return with_predictions.withColumn(
        "confidence", F.zeroifnull(1 / F.col("odds"))
    ).drop("odds")
