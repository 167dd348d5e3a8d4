"""Evaluate the models on held-out data."""

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from repairlens import Feeds
from repairlens.checks.sql import LATE_PARAMETERS_SQL
from repairlens.learning import queries, steps
from repairlens.learning.models import with_predicted_label
from repairlens.learning.unit_links import predict_unit_links
from repairlens.period import TRAINING_END
from repairlens.schemas import EXTRACT_SCHEMAS
from repairlens.sources.sql import ALL_UNITS_SQL, NAMED_STEPS_SQL, STEPS_SQL
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    frame,
    run_sql,
    collect_tuples,
    write_tables,
)

BASELINE_NAMES_SQL = f"""
SELECT step_id, min(opn_map) AS known_name FROM ({NAMED_STEPS_SQL}) GROUP BY step_id
HAVING known_name IS NULL OR (min(datetime_checkin) < '2023-07-01') IS NOT TRUE
"""
BASELINE_DIAGNOSES_SQL = f"""
SELECT step_id, step_id IN (SELECT step_id FROM ({LATE_PARAMETERS_SQL})) AS is_late
FROM process_steps WHERE operation IN ('RMA08', 'RMA09')
GROUP BY step_id HAVING max(datetime_checkout) >= '2023-07-01'
"""
DURATIONS_SQL = """
SELECT step_id, max(datetime_checkout) < '2023-07-01' AS is_past,
    date_diff('microsecond', min(datetime_checkin), max(datetime_checkout)) / 1e6 AS actual_seconds
FROM process_steps GROUP BY step_id HAVING min(datetime_checkin) IS NOT NULL
"""
BASELINE_DURATIONS_SQL = (
    f"SELECT step_id, actual_seconds FROM ({DURATIONS_SQL}) WHERE is_past IS NOT TRUE"
)


@pytest.fixture(scope="module")
def feeds(spark, medium_dir):
    return Feeds.read(spark, medium_dir)


@pytest.fixture(scope="module")
def one_example_dir(tmp_path_factory):
    def make_debug_step(step_id, month):
        checkin = datetime(2023, month, 1)
        checkout = datetime(2023, month, 2)
        return step_id, "1", "RMA1-1", step_id, 1, "RMA08", "PASS", checkin, checkout

    tables = {
        "process_steps": [make_debug_step(1, 5), make_debug_step(2, 8)],
        "operations_mapping": [("RMA08", "Debug")],
    }
    return write_tables(tmp_path_factory.mktemp("one"), tables)


def test_operation_classifier_is_accurate_without_label_leakage(feeds):
    predictions, scores = steps.classify_operations(feeds, TRAINING_END)
    labeled_rows = collect_tuples(
        predictions.dropna().select("known_name", "predicted_name")
    )
    accuracy = statistics.fmean(
        actual == predicted for actual, predicted in labeled_rows
    )
    assert accuracy > 0.88
    assert scores == {
        "held_out_steps": len(labeled_rows),
        "accuracy": pytest.approx(accuracy),
    }

    is_held_out = F.col("datetime_checkin") >= "2023-07-15"
    masked_steps = feeds.extracts["process_steps"].withColumn(
        "operation", F.when(is_held_out, "hidden").otherwise(F.col("operation"))
    )
    masked_predictions, _ = steps.classify_operations(
        feeds.replacing(process_steps=masked_steps), TRAINING_END
    )
    prediction_cols = ["step_id", "predicted_name"]
    assert collect_multiset(
        masked_predictions.select(*prediction_cols)
    ) == collect_multiset(predictions.select(*prediction_cols))


def test_proposes_name_for_unmapped_operation_code(feeds):
    mapping = feeds.extracts["operations_mapping"]
    [(_, expected_name)] = collect_tuples(mapping.where("operation = 'RMA44'"))
    feeds_without_code = feeds.replacing(
        operations_mapping=mapping.where("operation <> 'RMA44'")
    )
    predictions, _ = steps.classify_operations(feeds_without_code, TRAINING_END)
    proposals = steps.propose_operation_names(feeds_without_code, predictions).where(
        "operation = 'RMA44'"
    )
    [(_, proposed_name, _, share)] = collect_tuples(proposals)
    assert proposed_name == expected_name and share > 0.8


def test_late_entry_risk_meets_auc_threshold_and_is_calibrated(feeds):
    predictions, scores = steps.score_late_entry_risk(feeds, TRAINING_END)
    rows = collect_tuples(predictions.select("is_late", "risk"))
    late_risks, on_time_risks = (
        [risk for is_late, risk in rows if is_late == label] for label in (True, False)
    )
    auc = statistics.fmean(
        (a > b) + (a == b) / 2 for a in late_risks for b in on_time_risks
    )
    assert auc > 0.65
    assert scores["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert statistics.fmean(late_risks + on_time_risks) == pytest.approx(
        len(late_risks) / len(rows), abs=0.02
    )


def test_duration_model_outperforms_median_baseline(feeds, medium_dir):
    predictions, scores = steps.estimate_step_duration(feeds, TRAINING_END)
    rows = collect_tuples(predictions.where("actual_seconds > 0").drop("step_id"))
    _, [(median,)] = run_sql(
        f"SELECT median(actual_seconds) FROM ({DURATIONS_SQL}) WHERE is_past AND actual_seconds > 0",
        medium_dir,
    )
    error = statistics.fmean(
        abs(math.log(predicted / actual)) for actual, predicted in rows
    )
    assert error < 0.6 * statistics.fmean(
        abs(math.log(median / actual)) for actual, _ in rows
    )
    assert scores["mean_absolute_log_error"] == pytest.approx(error)


@pytest.mark.parametrize("folder", ["awkward_dir", "one_example_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement", "bounds"),
    [
        (queries.learn_operation_names, BASELINE_NAMES_SQL, (0, 1)),
        (queries.learn_late_entry_risk, BASELINE_DIAGNOSES_SQL, (0, 1)),
        (queries.learn_step_duration, BASELINE_DURATIONS_SQL, (1e-30, 1e30)),
    ],
    ids=["names", "risk", "duration"],
)
def test_every_held_out_step_has_a_prediction(
    spark, request, folder, query, statement, bounds
):
    data_dir = request.getfixturevalue(folder)
    predictions = query(spark, data_dir)
    assert_matches_sql(predictions.select(predictions.columns[:2]), statement, data_dir)
    for row in collect_tuples(predictions):
        assert None not in row[2:] and bounds[0] <= row[-1] <= bounds[1]


def test_links_units_with_typos_in_both_keys(spark, feeds, medium_dir):
    _, matched_keys = run_sql(
        f"""SELECT DISTINCT serial_number, rma_number
        FROM ({STEPS_SQL}) NATURAL JOIN ({ALL_UNITS_SQL}) ORDER BY ALL""",
        medium_dir,
    )
    # These typos are synthetic; the typos the model trains on do not include inserted letters.
    rng = random.Random(1)
    typos = {}
    for serial, rma in rng.sample(matched_keys, 100):
        position = rng.randrange(len(serial))
        typos[serial, rma] = (serial[:position] + "Z" + serial[position:], rma * 10 + 3)
    _, source_rows = run_sql(STEPS_SQL, medium_dir)
    corrupted_rows = []
    for *step, serial, rma in source_rows:
        if typo := typos.get((serial, rma)):
            step[1:3] = typo[0], f"RMA{typo[1]}"
        corrupted_rows.append(step)
    unknown_unit_rows = [
        (n, f"UNKNOWN{n}", "RMA1", 1, 1, None, None, None, None) for n in range(3)
    ]
    steps_df = frame(
        spark, corrupted_rows + unknown_unit_rows, EXTRACT_SCHEMAS["process_steps"]
    )

    links, scores = predict_unit_links(
        feeds.replacing(process_steps=steps_df), TRAINING_END
    )
    linked_keys = {
        row[:2]: row[3:5] for row in collect_tuples(links.where("is_linked"))
    }
    assert (
        sum(linked_keys.get(typo) == true_key for true_key, typo in typos.items()) >= 88
    )
    assert links.where("rma_number = 1 AND NOT is_linked").count() == len(
        unknown_unit_rows
    )
    assert scores["precision"] > 0.93 and scores["recall"] > 0.88


@pytest.mark.parametrize("folder", ["awkward_dir", "one_example_dir"])
def test_unit_links_have_one_row_per_unmatched_unit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    units = queries.learn_unit_links(spark, data_dir).select(
        "serial_number", "rma_number"
    )
    unmatched_sql = f"""SELECT serial_number, rma_number FROM ({STEPS_SQL})
        EXCEPT SELECT serial_number, rma_number FROM ({ALL_UNITS_SQL})"""
    assert_matches_sql(units, unmatched_sql, data_dir)


def make_step(step_id, operation, month, unit_type=1, seconds=60):
    checkin = datetime(2023, month, 1)
    checkout = checkin + timedelta(seconds=seconds)
    return (
        step_id,
        str(step_id),
        None,
        1,
        unit_type,
        operation,
        "PASS",
        checkin,
        checkout,
    )


def test_large_attribute_codes_do_not_collide(spark, tmp_path):
    codes = {"A": 5, "B": 1_029}
    rows = [make_step(n, "AB"[n % 2], month=5 if n < 40 else 8) for n in range(60)]
    tables = {
        "process_steps": rows,
        "operations_mapping": [(code, f"Name {code}") for code in codes],
        "parameter_entries": [
            (*row[:2], 1, 1, codes[row[5]], None, None, None) for row in rows
        ],
    }
    feeds = Feeds.read(spark, write_tables(tmp_path, tables))
    assert steps.classify_operations(feeds, TRAINING_END).scores["accuracy"] == 1


def test_join_based_naive_bayes_matches_reference_formula(spark):
    rng = random.Random(3)
    train_rows = [(rng.sample("abcdefg", 3), rng.choice("XYZ")) for _ in range(12)]
    test_rows = [(rng.sample("abcdefgh", size), None) for size in (0, 1, 2, 3, 5)]
    dfs = [
        frame(spark, rows, "tokens array<string>, name string")
        for rows in (test_rows, train_rows)
    ]
    vocabulary = {token for tokens, _ in train_rows for token in tokens}
    for tokens, _, predicted, confidence in collect_tuples(
        with_predicted_label(*dfs, "name")
    ):
        class_scores = {}
        for class_name in "XYZ":
            class_examples = [
                example for example, label in train_rows if label == class_name
            ]
            token_probs = {
                t: (sum(t in e for e in class_examples) + 0.1)
                / (len(class_examples) + 0.2)
                for t in vocabulary
            }
            likelihoods = [
                prob if token in tokens else 1 - prob
                for token, prob in token_probs.items()
            ]
            class_scores[class_name] = len(class_examples) * math.prod(likelihoods)
        assert predicted == max(class_scores, key=class_scores.get)
        assert confidence == pytest.approx(
            class_scores[predicted] / sum(class_scores.values())
        )


def test_high_cardinality_unit_types_do_not_displace_operation_features(
    spark, tmp_path
):
    durations = {"SHORT": 10, "LONG": 36_000}
    step_specs = [
        ("USUAL", unit_type, 600, month)
        for unit_type in range(5_000)
        for month in (2, 3, 4)
    ]
    step_specs += [
        (name, 0, seconds, 5)
        for name, seconds in durations.items()
        for _ in range(5_000)
    ]
    step_specs += [(name, 0, seconds, 8) for name, seconds in durations.items()]
    rows = [
        make_step(step_id, operation, month, unit_type, seconds)
        for step_id, (operation, unit_type, seconds, month) in enumerate(step_specs)
    ]
    data_dir = write_tables(tmp_path, {"process_steps": rows})
    estimates = collect_tuples(
        queries.learn_step_duration(spark, data_dir).drop("step_id")
    )
    assert dict(estimates) == pytest.approx({10: 10, 36_000: 36_000}, rel=0.2)


def test_matches_on_rma_and_timing_when_serial_is_null_or_has_two_typos(
    spark, feeds, medium_dir
):
    _, matched_keys = run_sql(
        f"""SELECT min(serial_number), rma_number FROM ({STEPS_SQL}) NATURAL JOIN ({ALL_UNITS_SQL})
        GROUP BY ALL ORDER BY ALL""",
        medium_dir,
    )
    # These typos and null serial numbers are synthetic.
    typos = {
        (serial, rma): f"Y{serial[1:-3]}Z{serial[-2:]}" if index % 2 else None
        for index, (serial, rma) in enumerate(random.Random(2).sample(matched_keys, 60))
    }
    corrupted_rows = []
    for *step, serial, rma in run_sql(STEPS_SQL, medium_dir)[1]:
        if (serial, rma) in typos:
            step[1:3] = typos[serial, rma], f"RMA{rma}"
        corrupted_rows.append(step)
    steps_df = frame(spark, corrupted_rows, EXTRACT_SCHEMAS["process_steps"])

    links, _ = predict_unit_links(feeds.replacing(process_steps=steps_df), TRAINING_END)
    candidates = {
        row[:2]: row[3:5] for row in collect_tuples(links.dropna(subset="rma_dim_id"))
    }
    predicted_keys = {
        true_key: candidates.get((typo, true_key[1]))
        for true_key, typo in typos.items()
    }
    assert None not in predicted_keys.values()
    assert (
        sum(
            true_key == predicted_key
            for true_key, predicted_key in predicted_keys.items()
        )
        >= 50
    )


def test_links_agree_with_held_out_manual_reviews(spark, feeds, medium_dir):
    reviews = spark.read.parquet(f"{medium_dir}/link_reviews.parquet").orderBy(
        "review_id"
    )
    link_cols = ["serial_number", "rma_number", "rma_dim_id"]
    reviewed_links = {
        row[:2]: row[2] for row in collect_tuples(reviews.select(link_cols)) if row[2]
    }
    links = (
        predict_unit_links(feeds, TRAINING_END)
        .predictions.where("is_linked")
        .select(link_cols)
    )
    matches_review = [
        reviewed_links[row[:2]] == row[2]
        for row in collect_tuples(links)
        if row[:2] in reviewed_links
    ]
    assert (
        len(matches_review) > 0.85 * len(reviewed_links)
        and statistics.fmean(matches_review) > 0.93
    )
