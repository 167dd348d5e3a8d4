"""Test the generic operators against brute-force Python reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from repairlens.operators import inequality, joins, similar, skew
from repairlens.operators.components import connected_components
from repairlens.operators.latest import latest_per_key
from repairlens.operators.ordered import (
    OrderedRows,
    as_of_join,
    max_of,
    with_global_row_number,
    sum_of,
)
from repairlens.operators.preview import first_rows, sample_rows
from repairlens.operators.quantiles import exact_quantiles
from repairlens.settings import overriding
from tests.support import (
    NO_COALESCE_CONFIG,
    collect_multiset,
    force_key_salting,
    frame,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with overriding(spark, NO_COALESCE_CONFIG):
        yield


@pytest.fixture
def rng():
    return random.Random(11)


def generate_skewed_key(rng):
    return rng.choice([5, 5, 5, None, rng.randrange(12)])


@pytest.mark.parametrize("salted", [False, True])
def test_joins_are_null_safe_and_preserve_duplicates(spark, rng, monkeypatch, salted):
    if salted:
        force_key_salting(monkeypatch)
    left = [(generate_skewed_key(rng), rng.randrange(3)) for _ in range(80)]
    right = [(generate_skewed_key(rng), rng.randrange(3)) for _ in range(12)]
    left_df = frame(spark, left, "k bigint, a int")
    right_df = frame(spark, right, "k int, b int")
    hot_keys = joins.find_hot_keys(left_df, ["k"])
    assert bool(hot_keys) == salted

    expected_inner = Counter(
        (k, a, b) for k, a in left for right_key, b in right if k == right_key
    )
    unmatched = [row for row in left if row[0] not in dict(right)]
    expected_left = expected_inner + Counter((*row, None) for row in unmatched)
    assert (
        collect_multiset(joins.inner_join(left_df, right_df, ["k"], hot_keys))
        == expected_inner
    )
    assert (
        collect_multiset(joins.lookup(left_df, right_df, ["k"], hot_keys))
        == expected_left
    )
    assert (
        collect_multiset(joins.lookup_one_to_many(left_df, right_df, ["k"], hot_keys))
        == expected_left
    )
    assert collect_multiset(
        joins.without_match(left_df, right_df, ["k"], hot_keys)
    ) == Counter(unmatched)
    assert collect_multiset(
        joins.with_match(left_df, right_df, ["k"], hot_keys)
    ) == Counter(left) - Counter(unmatched)


def test_latest_per_key_prefers_null_timestamps_then_higher_ids(spark):
    rows = [
        (1, 9, 1, "a"),
        (1, None, 0, None),
        (2, 5, 1, "a"),
        (2, 5, 2, "b"),
        (None, 1, 1, "c"),
    ]
    df = frame(spark, rows, "k int, at int, id int, status string")
    assert collect_multiset(latest_per_key(df, ["k"], ["at", "id"])) == Counter(
        [rows[1], rows[3], rows[4]]
    )


@pytest.mark.parametrize(
    "cut", ["all keys", "hot keys", "more hot keys than are listed"]
)
def test_running_aggregates_carry_across_range_partitions(spark, rng, monkeypatch, cut):
    force_key_salting(monkeypatch)
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3 if cut == "hot keys" else 1)
    rows = [
        (generate_skewed_key(rng), n, rng.choice([None] * 30 + [n % 97]))
        for n in range(600)
    ]
    df = frame(spark, rows, "k int, n int, v int")
    hot_keys = None if cut == "all keys" else skew.find_hot_keys(df, ["k"])
    ordered = OrderedRows.of(df, ["k"], ["n"], hot_keys)
    totals = ordered.with_preceding(total=sum_of(F.col("v")), top=max_of(F.col("v")))

    def compute_expected_row(key, n, value):
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        return key, n, value, sum(preceding), max(preceding, default=None)

    assert collect_multiset(totals.rows()) == Counter(
        compute_expected_row(*row) for row in rows
    )
    assert ordered.ranged.where("k = 5").select("_range").distinct().count() > 3
    unsplit_keys = {
        key
        for (key,) in collect_tuples(ordered.ranged.where("_range IS NULL").select("k"))
    }
    assert unsplit_keys == (set(range(12)) - {5} if cut == "hot keys" else set())


@pytest.mark.parametrize("salted", [False, True])
def test_inequality_join_returns_each_pair_once(spark, rng, monkeypatch, salted):
    if salted:
        force_key_salting(monkeypatch)
    monkeypatch.setattr(inequality, "RANKS_PER_BLOCK", 4)

    def generate_rows():
        times = [None, *range(15)]
        return [
            (generate_skewed_key(rng), rng.choice(times), rng.choice([None, 1, 2]))
            for _ in range(120)
        ]

    earlier, later = generate_rows(), generate_rows()
    joined_df = inequality.inequality_join(
        frame(spark, earlier, "k int, since int, a int"),
        "since",
        frame(spark, later, "k int, until int, b int"),
        "until",
        ["k"],
    )
    assert collect_multiset(
        joined_df.select("k", "since", "a", "until", "b")
    ) == Counter(
        {
            (key, since, a, until, b)
            for key, since, a in earlier
            for other_key, until, b in later
            if key == other_key and None not in (since, until) and until > since
        }
    )


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark, rng):
    events = [
        (generate_skewed_key(rng), rng.randrange(40), n, f"e{n}") for n in range(40)
    ]
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 20, rng.randrange(40)]))
        for _ in range(400)
    ]
    joined_df = as_of_join(
        frame(spark, rows, "k int, t int"),
        F.col("t"),
        frame(spark, events, "k int, at int, id int, name string"),
        ["k"],
        ["at", "id"],
    )

    def get_latest_event_name(key, time):
        candidates = [
            e[1:] for e in events if e[0] == key and time is not None and e[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    assert collect_multiset(joined_df.select("k", "t", "event.name")) == Counter(
        (*row, get_latest_event_name(*row)) for row in rows
    )


def test_global_row_number_is_contiguous_and_spreads_ties_across_partitions(spark):
    df = spark.range(0, 3_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("value")
    )
    numbered_df = with_global_row_number(df, [F.asc_nulls_last("value")], "position")
    sorted_values = [n for n in range(3_000) if n % 3] + [None] * 1_000
    assert collect_tuples(numbered_df) == list(enumerate(sorted_values, start=1))
    assert (
        max(collect_multiset(numbered_df.select(F.spark_partition_id())).values()) < 700
    )


def test_quantiles_are_exact(spark, rng):
    rows = [(generate_skewed_key(rng), rng.randrange(200)) for _ in range(700)]
    counts_df = frame(spark, rows, "k int, v int").groupBy("k", "v").count()
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}

    def compute_expected_row(key):
        group = sorted(v for k, v in rows if k == key)
        return key, *(group[math.ceil(q * len(group)) - 1] for q in quantiles.values())

    assert collect_multiset(
        exact_quantiles(counts_df, ["k"], "v", "count", quantiles)
    ) == Counter(map(compute_expected_row, dict(rows)))


def test_connected_components_on_chain_star_and_random_graphs(spark, rng, monkeypatch):
    force_key_salting(monkeypatch)
    chain = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_050, n) for n in range(2_000, 2_100)],
        (7, None),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(frame(spark, edges, "a int, b int"), "a", "b")
    assert collect_multiset(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def mutate_text(rng, text):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "0", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.fixture
def near_texts(rng):
    lengths = (
        0,
        2,
        12,
        similar.MAX_SHORT_TEXT_LENGTH,
        similar.MAX_SHORT_TEXT_LENGTH + 1,
        45,
    )
    base_texts = ["".join(rng.choices("01é", k=length)) for length in lengths]

    def generate_texts(count):
        return {
            (rng.choice([1] * 9 + [2]), mutate_text(rng, rng.choice(base_texts)))
            for _ in range(count)
        }

    return generate_texts(60), generate_texts(220)


def test_edit_distance_join_finds_all_pairs_within_threshold(spark, near_texts):
    probes, targets = near_texts
    block_sizes = Counter(block for block, _ in targets)
    assert block_sizes[2] <= similar.SMALL_BLOCK < block_sizes[1]
    matches_df = similar.edit_distance_join(
        frame(spark, [*probes, (1, None)], "block int, p string"),
        "p",
        frame(spark, [*targets, *targets], "block int, t string"),
        "t",
        ["block"],
        2,
    )
    pairs = [
        (b, p, t, edit_distance(p, t)) for b, p in probes for c, t in targets if b == c
    ]
    assert collect_multiset(matches_df) == Counter(
        pair for pair in pairs if pair[-1] <= 2
    )


def test_resegmenting_long_strings_with_shared_segments_preserves_matches(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(similar, "SMALL_BLOCK", 3)
    base_text = "".join(rng.choices("01é", k=2 * similar.MAX_SHORT_TEXT_LENGTH))
    probes, targets = (
        {mutate_text(rng, base_text) for _ in range(count)} for count in (25, 60)
    )
    left_df = frame(spark, zip(probes), "p string")
    right_df = frame(spark, zip(targets), "t string")
    matches_df = similar.edit_distance_join(left_df, "p", right_df, "t", [], 2)
    pairs = [(p, t, edit_distance(p, t)) for p in probes for t in targets]
    assert collect_multiset(matches_df) == Counter(
        pair for pair in pairs if pair[-1] <= 2
    )


def test_single_typo_join_matches_single_edits_and_adjacent_transpositions(
    spark, near_texts
):
    probes, targets = ({text for _, text in side} for side in near_texts)
    matches_df = similar.single_typo_join(
        frame(spark, zip([*probes, "400123"]), "p string"),
        "p",
        frame(spark, zip([*targets, "400213"]), "t string"),
        "t",
    )
    pairs = {(p, t, edit_distance(p, t)) for p in probes for t in targets}
    assert set(collect_tuples(matches_df.where("distance <= 1"))) == {
        pair for pair in pairs if pair[-1] <= 1
    }
    assert ("400123", "400213", 2) in collect_tuples(matches_df)


def test_preview_without_limit_returns_all_rows(spark):
    df = frame(spark, [(2,), (None,), (1,), (1,)], "v int")
    assert collect_tuples(first_rows(df, 3)) == [(1,), (1,), (2,)]
    for result_df in (
        first_rows(df),
        first_rows(df, 0),
        sample_rows(df),
        sample_rows(df, 9),
    ):
        assert collect_multiset(result_df) == collect_multiset(df)


def test_sample_weights_duplicates_equally_and_ignores_input_order(spark):
    rows = (
        [(-1,)] * 3_000
        + [(n,) for n in range(3_000)]
        + [(n,) for n in range(3_000, 4_000)] * 3
    )
    df = frame(spark, rows, "v int")
    sample = collect_multiset(sample_rows(df, 900, seed=7))
    assert sample.total() == 900 and sample <= Counter(rows)
    bucket_counts = Counter(
        min(max(value // 3_000, -1), 1) for (value,) in sample.elements()
    )
    assert all(abs(bucket_counts[bucket] - 300) < 55 for bucket in (-1, 0, 1))
    assert (
        collect_multiset(
            sample_rows(frame(spark, rows[::-1], "v int").repartition(3), 900, 7)
        )
        == sample
    )
    assert collect_multiset(sample_rows(df, 900, seed=8)) != sample
