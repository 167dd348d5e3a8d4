"""Record linkage between shop-floor units with corrupted keys and their portal records.

The model is self-supervised and needs no labelled links. It builds synthetic examples from units
that already match, simulating operator typos and missing keys. It then generates candidates for
them and learns how similarity in serial, RMA number and timing identifies the true match. The true
record is withheld for some examples, so the model also learns when there is no match.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions.keys import clean_serial, workorder_items
from repairlens.functions.predicates import holds
from repairlens.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    add_seconds,
    seconds_between,
)
from repairlens.history.lookups import get_first_milestones
from repairlens.learning.models import (
    ModelResult,
    signed_log2_bucket,
    tokens,
    with_probability,
)
from repairlens.operators.frames import union_by_name
from repairlens.operators.joins import lookup, inner_join
from repairlens.operators.latest import latest_per_key
from repairlens.operators.ordered import as_of_join
from repairlens.operators.similar import edit_distance_join, single_typo_join
from repairlens.operators.skew import find_hot_keys
from repairlens.schemas import RECORD_KEY, UNIT_KEY
from repairlens.sources.feeds import Feeds
from repairlens.storage.scratch import materialize

LINK_THRESHOLD = 0.5
# Maximum delay between a unit's first step and the portal recording its arrival.
_PORTAL_LAG_SECONDS = 3 * SECONDS_PER_DAY
# Timestamps closer than this are treated as simultaneous.
_TIME_TOLERANCE_SECONDS = 300
# Maximum edit distance between serials that share an RMA number.
_MAX_EDITS_WITHIN_RMA = 2


def _spelling(serial: Column) -> Column:
    """Normalise a serial by trimming, uppercasing and stripping leading zeros; null if empty."""
    return F.nullif(F.ltrim(F.upper(F.trim(serial)), F.lit("0")), F.lit(""))


def _prepare_portal_records(feeds: Feeds, units: DataFrame) -> DataFrame:
    """Return each record's keys and time span; ``is_seen`` flags an exact shop-floor key match."""
    repairs = feeds.repairs.groupBy(*RECORD_KEY).agg(
        F.min("status_at").alias("first_status"),
        F.max("status_at").alias("last_status"),
    )
    receipts = get_first_milestones(
        feeds.logistics, {"received_at": feeds.rules.received}
    )
    records = feeds.all_units.join(repairs, "rma_dim_id", "left").join(
        receipts, "rma_dim_id", "left"
    )
    floor_keys = units.select(*UNIT_KEY, F.lit(True).alias("is_seen"))
    return lookup(
        records, floor_keys, UNIT_KEY, feeds.hot(feeds.all_units, UNIT_KEY)
    ).select(
        *RECORD_KEY,
        holds(F.col("is_seen")).alias("is_seen"),
        F.col("serial_number").alias("portal_serial"),
        F.col("rma_number").alias("portal_rma"),
        _spelling(F.col("serial_number")).alias("portal_spelling"),
        F.least("received_at", "first_status").alias("arrived_at"),
        "first_status",
        "last_status",
    )


def _prepare_floor_units(feeds: Feeds) -> DataFrame:
    """Return each shop-floor unit's time span and normalised serial.

    A missing serial falls back to the one in the work order.
    """
    units = feeds.steps.groupBy(*UNIT_KEY).agg(
        F.min("datetime_checkin").alias("first_step"),
        F.max("datetime_checkin").alias("last_step"),
        F.max("workorder").alias("workorder"),
    )
    workorder_serial = clean_serial(workorder_items(F.col("workorder"))[1])
    normalised_serial = F.coalesce(
        _spelling(F.col("serial_number")), _spelling(workorder_serial)
    )
    return units.withColumn("spelling", normalised_serial).drop("workorder")


def _deterministic_choice(salt: str, num_choices: Column | int) -> Column:
    """Hash the salt and unit key to a reproducible integer in ``[0, num_choices)``."""
    return F.pmod(F.xxhash64(F.lit(salt), *UNIT_KEY), F.lit(num_choices)).cast("int")


def _inject_typo(text: Column, salt: str) -> Column:
    """Apply one character substitution, deletion, insertion or adjacent transposition."""
    position = (
        _deterministic_choice(f"{salt} position", F.greatest(F.length(text), F.lit(1)))
        + 1
    )
    digit = _deterministic_choice(f"{salt} digit", 10).cast("string")
    variants = F.array(
        F.overlay(text, digit, position, 1),
        F.overlay(text, F.lit(""), position, 1),
        F.overlay(text, digit, position, 0),
        F.overlay(text, F.reverse(text.substr(position, F.lit(2))), position, 2),
    )
    return F.get(variants, _deterministic_choice(f"{salt} slip", 4))


def _build_searches(units: DataFrame, records: DataFrame) -> DataFrame:
    """Build search rows: unmatched units as is, matched units as corrupted synthetic examples."""
    portal_keys = (
        records.select("portal_serial", "portal_rma").toDF(*UNIT_KEY).distinct()
    )
    flagged_units = lookup(
        units, portal_keys.withColumn("is_exercise", F.lit(True)), UNIT_KEY
    )
    is_synthetic = holds(F.col("is_exercise"))
    serial = F.col("spelling")
    rma_text = F.col("rma_number").cast("string")
    typo_serial = _inject_typo(serial, "serial")
    serial_variants = F.array(
        *[serial, typo_serial] * 3,
        _inject_typo(typo_serial, "serial again"),
        F.lit(None),
    )
    rma_variants = F.array(
        rma_text,
        rma_text,
        _inject_typo(rma_text, "rma"),
        F.reverse(rma_text),
        F.lit(None),
    )
    serial_index = F.when(is_synthetic, _deterministic_choice("serial", 8)).otherwise(0)
    # If the serial has two typos or is null, keep the RMA number so the unit stays identifiable.
    rma_index = F.when(
        is_synthetic & (serial_index < 6), _deterministic_choice("rma", 5)
    ).otherwise(0)
    # A key is mistyped either at intake, which leaves its record without steps, or in one step.
    is_one_step = (
        is_synthetic & (serial_index < 6) & (_deterministic_choice("one step", 4) == 0)
    )
    return flagged_units.withColumns(
        {
            "is_one_step": is_one_step,
            "last_step": F.when(is_one_step, F.col("first_step")).otherwise(
                F.col("last_step")
            ),
            "is_exercise": is_synthetic,
            "is_withheld": is_synthetic & (_deterministic_choice("withhold", 5) == 0),
            "spelling": F.get(serial_variants, serial_index),
            "rma_text": F.get(rma_variants, rma_index),
        }
    )


def _find_candidates_by_serial(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Find records with a serial within one typo, or ``_MAX_EDITS_WITHIN_RMA`` on the same RMA.

    Records that share a serial are successive repair visits. For each similar serial, the only
    candidates are the visit during which the unit's work began and the visit with its RMA number.
    """
    visit_order = ["arrived_at", *RECORD_KEY]
    serial_key = ["portal_spelling"]
    similar_serials = single_typo_join(
        searches, "spelling", records, "portal_spelling"
    ).drop("distance")
    typo_matches = materialize(
        inner_join(
            searches,
            similar_serials,
            ["spelling"],
            find_hot_keys(searches, ["spelling"]),
        )
    )
    arrival_cutoff = add_seconds(F.col("first_step"), F.lit(_PORTAL_LAG_SECONDS))
    hot_keys = [
        *find_hot_keys(typo_matches, serial_key),
        *find_hot_keys(records, serial_key),
    ]
    by_time = as_of_join(
        typo_matches, arrival_cutoff, records, serial_key, visit_order, hot_keys
    )

    with_rma = _with_portal_rma(searches)
    join_keys = ["portal_rma", "spelling"]
    similar_in_rma = edit_distance_join(
        with_rma,
        "spelling",
        records,
        "portal_spelling",
        ["portal_rma"],
        _MAX_EDITS_WITHIN_RMA,
    )
    rma_matches = inner_join(
        with_rma,
        similar_in_rma.drop("distance"),
        join_keys,
        find_hot_keys(with_rma, join_keys),
    )
    serial_and_rma = [*serial_key, "portal_rma"]
    by_rma = inner_join(
        union_by_name([_with_portal_rma(typo_matches), rma_matches]),
        latest_per_key(
            records.dropna(subset=serial_and_rma), serial_and_rma, visit_order
        ),
        serial_and_rma,
    )
    return union_by_name([by_time.select(*typo_matches.columns, "event.*"), by_rma])


def _with_portal_rma(searches: DataFrame) -> DataFrame:
    rma_number = F.col("rma_text").try_cast("long")
    return searches.withColumn("portal_rma", rma_number).where(rma_number.isNotNull())


def _find_candidates_by_time(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Find records on a unit's RMA with the nearest start or end time, regardless of serial.

    The as-of join runs backward and forward on both times, each as a separate timeline, so even a
    long-running RMA yields at most four candidates per unit.
    """

    def explode_timelines(df: DataFrame, *timestamps: Column) -> DataFrame:
        offsets = [
            seconds_between(timestamp_literal(datetime.min), ts) for ts in timestamps
        ]
        signed_offsets = F.array(
            *[sign * offset for offset in offsets for sign in (1, -1)]
        )
        return df.select("*", F.posexplode(signed_offsets).alias("timeline", "tick"))

    search_times = explode_timelines(
        _with_portal_rma(searches), F.col("first_step"), F.col("last_step")
    )
    record_times = explode_timelines(
        records, F.coalesce("first_status", "arrived_at"), F.col("last_status")
    )
    join_keys = ["portal_rma", "timeline"]
    hot_keys = [
        *find_hot_keys(search_times, join_keys),
        *find_hot_keys(record_times, join_keys),
    ]
    nearest = as_of_join(
        search_times,
        F.col("tick"),
        record_times,
        join_keys,
        ["tick", *RECORD_KEY],
        hot_keys,
    )
    return nearest.select(*searches.columns, "portal_rma", "event.*").drop("tick")


def _generate_candidates(searches: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct pairs of search row and candidate portal record."""
    candidates = union_by_name(
        [
            _find_candidates_by_serial(searches, records),
            _find_candidates_by_time(searches, records),
        ]
    )
    return candidates.where(F.isnotnull("rma_dim_id")).distinct()


def _with_comparison_features(candidates: DataFrame) -> DataFrame:
    """Add features comparing each candidate with its unit and with the unit's other candidates."""

    def bucket_time_gap(step_time_col: str, portal_time: Column) -> Column:
        seconds = seconds_between(portal_time, F.col(step_time_col))
        return signed_log2_bucket((seconds / _TIME_TOLERANCE_SECONDS).cast("long"))

    def capped_edit_distance(search_col: str, portal_value: Column) -> Column:
        edits = F.levenshtein(search_col, portal_value, 2)
        return F.when(edits < 0, 3).otherwise(edits)

    # A unit has at most two candidates per similar serial, plus four time-based candidates.
    unit_window = Window.partitionBy(*UNIT_KEY)
    serial_distance = capped_edit_distance("spelling", F.col("portal_spelling"))
    rma_distance = capped_edit_distance("rma_text", F.col("portal_rma").cast("string"))
    end_gap = bucket_time_gap("last_step", F.col("last_status"))
    start_gap = bucket_time_gap("first_step", F.coalesce("first_status", "arrived_at"))
    is_true_match = F.struct(*UNIT_KEY).eqNullSafe(
        F.struct("portal_serial", "portal_rma")
    )
    has_own_steps = F.col("is_seen") & ~(is_true_match & ~F.col("is_one_step"))
    features = tokens(
        steps=F.struct(has_own_steps, F.col("first_step") == F.col("last_step")),
        serial_distance=serial_distance,
        rma_distance=rma_distance,
        start_gap=start_gap,
        end_gap=end_gap,
        both_keys=F.struct(serial_distance, rma_distance),
        rivals=signed_log2_bucket(F.count("*").over(unit_window)),
        nearest_serial=serial_distance == F.min(serial_distance).over(unit_window),
        nearest_start=F.abs(start_gap) == F.min(F.abs(start_gap)).over(unit_window),
        nearest_end=F.abs(end_gap) == F.min(F.abs(end_gap)).over(unit_window),
    )
    eligible_candidates = candidates.where(~(is_true_match & F.col("is_withheld")))
    return eligible_candidates.withColumns(
        {"tokens": features, "is_true": is_true_match}
    )


def predict_unit_links(feeds: Feeds, training_end: datetime) -> ModelResult:
    """Predict the most likely portal record, if any, for each unmatched shop-floor unit.

    Synthetic examples that began before ``training_end`` are used for training, and the rest for
    evaluation.
    """
    units = materialize(_prepare_floor_units(feeds))
    records = materialize(_prepare_portal_records(feeds, units))
    searches = materialize(_build_searches(units, records))
    pairs = materialize(
        _with_comparison_features(_generate_candidates(searches, records))
    )
    is_before_cutoff = holds(F.col("first_step") < timestamp_literal(training_end))
    scored = with_probability(
        pairs,
        pairs.where(F.col("is_exercise") & is_before_cutoff),
        "is_true",
        "link_probability",
    )
    link_cols = [*RECORD_KEY, "portal_serial", "portal_rma", "link_probability"]
    best_matches = latest_per_key(
        scored.select(*UNIT_KEY, *link_cols, "is_true"),
        UNIT_KEY,
        ["link_probability", *RECORD_KEY],
    )
    is_linked = holds(F.col("link_probability") > LINK_THRESHOLD)
    results = materialize(
        lookup(searches, best_matches, UNIT_KEY).withColumn("is_linked", is_linked)
    )

    true_positives = F.count_if(F.col("is_linked") & F.col("is_true"))
    metrics = results.where(F.col("is_exercise") & ~is_before_cutoff).agg(
        F.count("*").alias("held_out_units"),
        F.try_divide(true_positives, F.count_if("is_linked")).alias("precision"),
        F.try_divide(true_positives, F.count_if(~F.col("is_withheld"))).alias("recall"),
    )
    predictions = results.where(~F.col("is_exercise")).select(
        *UNIT_KEY, *link_cols, "is_linked"
    )
    return ModelResult(predictions, metrics.first().asDict())
