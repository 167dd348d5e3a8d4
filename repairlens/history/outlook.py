"""Estimate how soon repairs close, using a Markov chain in which the closed status is absorbing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairlens.history.timelines import count_status_transitions
from repairlens.operators.frames import record, explode_records, union_by_name
from repairlens.operators.joins import join_dimension
from repairlens.storage.scratch import materialize, stage, temporary_folder


def _build_transition_edges(transitions: DataFrame) -> DataFrame:
    """Build ``status`` to ``target`` edges, with zero-weight self-loops so every status appears."""
    to_status = F.col("status")
    from_status = F.col("previous_status")
    edges = explode_records(
        [
            record(status=from_status, target=to_status, moves=F.col("moves")),
            record(status=to_status, target=to_status, moves=F.lit(0).cast("long")),
        ]
    )
    return transitions.select(edges).where(F.isnotnull("status")).distinct()


def compute_close_probabilities(
    history: DataFrame, closed_status: str, max_changes: int
) -> DataFrame:
    """Compute each status's probability of closing within k changes, for k = 1..``max_changes``."""
    if max_changes < 1:
        raise ValueError("max_changes must be at least 1")
    weighted_mean = F.try_divide(
        F.sum(F.col("moves") * F.col("close_probability")), F.sum("moves")
    )
    probability = F.when(F.col("status") == closed_status, 1.0).otherwise(
        F.zeroifnull(weighted_mean)
    )
    results = []
    with temporary_folder(history.sparkSession, "outlook") as temp_dir:
        edges = stage(
            _build_transition_edges(count_status_transitions(history)),
            f"{temp_dir}/links",
        )
        is_closed = (F.col("target") == closed_status).cast("double")
        scored_edges = edges.withColumn("close_probability", is_closed)
        for num_changes in range(1, max_changes + 1):
            probabilities = scored_edges.groupBy("status").agg(
                probability.alias("close_probability")
            )
            probabilities = stage(probabilities, f"{temp_dir}/{num_changes}")
            results.append(probabilities.withColumn("max_changes", F.lit(num_changes)))
            target_probabilities = probabilities.withColumnRenamed("status", "target")
            scored_edges = join_dimension(
                edges, target_probabilities, ["target"], "left"
            )
        return materialize(
            union_by_name(results).select("status", "max_changes", "close_probability")
        )
