"""Data quality check definitions and execution with shared scans and joins.

A check evaluates the rows of one feed, joined to evidence aggregated per key from the other
feeds, and labels the failing rows. Since evidence has one row per key, joining it never
duplicates or drops a row, and all checks on a feed can be evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repairlens.cases.findings import union_findings
from repairlens.functions.predicates import holds
from repairlens.operators.joins import TOTALS_KEY, lookup_totals, with_flags
from repairlens.operators.skew import is_large
from repairlens.rules import Rules
from repairlens.schemas import LABEL_COLUMN
from repairlens.sources.feeds import Feeds

Condition = Callable[[Rules], Column]
View = Callable[[Feeds], DataFrame]


@dataclass(frozen=True)
class Evidence:
    """A lookup table with one row per join key, whose other columns a check may reference.

    ``summarize_for`` builds the table for a given DataFrame and may omit keys not present in it.
    """

    keys: tuple[str, ...]
    summarize: View
    summarize_for: Callable[[Feeds, DataFrame], DataFrame] | None = None

    def build(self, feeds: Feeds) -> DataFrame:
        """Build the table for storage or display, dropping the internal join columns."""
        return self.summarize(feeds).drop(*TOTALS_KEY)


@dataclass(frozen=True)
class Check:
    """A validation rule for the rows of a ``feed``, optionally filtered by ``scope``.

    ``needs`` lists the evidence that ``fails`` references. ``shows`` returns diagnostic columns,
    included when the check runs standalone. ``by_key`` means that ``fails`` references a single
    evidence table and nothing else, so a large feed can be evaluated without shuffling it.
    ``keys_from`` may then supply a smaller view containing all of the feed's keys, to save a scan.
    """

    name: str
    label: str
    feed: View
    fails: Condition
    needs: tuple[Evidence, ...] = ()
    scope: Condition | None = None
    shows: Callable[[], Sequence[Column | str]] = tuple
    by_key: bool = False
    keys_from: View | None = None

    def verdict(self, rules: Rules) -> Column:
        """Return true for failing rows, false for passing rows, and null for rows out of scope."""
        fails = holds(self.fails(rules))
        return F.when(self.scope(rules), fails) if self.scope else fails

    def rows(self, feeds: Feeds) -> DataFrame:
        """Return the rows in scope for this check."""
        return (
            self.feed(feeds).where(self.scope(feeds.rules))
            if self.scope
            else self.feed(feeds)
        )

    def run(self, feeds: Feeds) -> DataFrame:
        """Return the failing rows with the diagnostic columns and the label."""
        df = self.rows(feeds)
        enriched_df = _join_evidence(
            feeds, df, [self], _build_evidence_tables(feeds, [self])
        )
        return enriched_df.where(self.fails(feeds.rules)).select(
            *df.columns, *self.shows(), F.lit(self.label).alias(LABEL_COLUMN)
        )


def evidence(keys: tuple[str, ...], **options) -> Callable[[View], Evidence]:
    """Return a decorator that wraps a per-key aggregation of the feeds as ``Evidence``."""
    return lambda summarize: Evidence(keys, summarize, **options)


def check(label: str, feed: View, **options) -> Callable[[Condition], Check]:
    """Return a decorator that wraps a failure predicate as a ``Check`` of the same name."""
    return lambda fails: Check(fails.__name__, label, feed, fails, **options)


def get_required_evidence(checks: Iterable[Check]) -> list[Evidence]:
    """Return the deduplicated evidence required by the checks."""
    return list(dict.fromkeys(item for chk in checks for item in chk.needs))


def _build_evidence_tables(
    feeds: Feeds, checks: Iterable[Check]
) -> dict[Evidence, DataFrame]:
    return {item: item.summarize(feeds) for item in get_required_evidence(checks)}


def _join_evidence(
    feeds: Feeds,
    df: DataFrame,
    checks: Sequence[Check],
    tables: Mapping[Evidence, DataFrame],
) -> DataFrame:
    """Join the required evidence to ``df``, which is the checks' shared feed or a subset of it."""
    for item in get_required_evidence(checks):
        hot_keys = feeds.hot(checks[0].feed(feeds), item.keys)
        df = lookup_totals(df, tables[item], item.keys, hot_keys)
    return df


def _evaluate_by_key(
    feeds: Feeds,
    df: DataFrame,
    checks: Sequence[Check],
    tables: Mapping[Evidence, DataFrame],
) -> tuple[DataFrame, Sequence[Check]]:
    """Return ``df`` with a flag per ``by_key`` check, and the checks rewritten to use the flags."""

    def use_flag_column(chk: Check) -> Check:
        return replace(chk, needs=(), fails=lambda rules: F.col(chk.name))

    by_key_checks = [chk for chk in checks if chk.by_key and len(chk.needs) == 1]
    for item in get_required_evidence(by_key_checks):
        dependent_checks = [chk for chk in by_key_checks if item in chk.needs]
        flags = {chk.name: chk.fails(feeds.rules) for chk in dependent_checks}
        hot_keys = feeds.hot(checks[0].feed(feeds), item.keys)
        keys_df = (
            dependent_checks[0].keys_from(feeds)
            if dependent_checks[0].keys_from
            else None
        )
        df = with_flags(df, tables[item], item.keys, hot_keys, flags, keys_df)
    return df, [use_flag_column(chk) if chk in by_key_checks else chk for chk in checks]


def _explode_failures(
    df: DataFrame, checks: Sequence[Check], rules: Rules
) -> DataFrame:
    """Return one row per input row and failed check, with that check's label."""
    if len(checks) == 1:
        # A plain filter allows predicate pushdown below the joins.
        return df.where(checks[0].fails(rules)).withColumn(
            LABEL_COLUMN, F.lit(checks[0].label)
        )
    labels = F.array(*[F.when(chk.fails(rules), chk.label) for chk in checks])
    # With a plain ``explode``, Spark would evaluate each row twice to filter out empty arrays.
    labeled_df = df.withColumn(LABEL_COLUMN, labels).withColumn(
        LABEL_COLUMN, F.explode_outer(LABEL_COLUMN)
    )
    return labeled_df.where(F.isnotnull(LABEL_COLUMN))


def run_checks(
    feeds: Feeds,
    checks: Sequence[Check],
    schema: StructType,
    tables: Mapping[Evidence, DataFrame] | None = None,
) -> DataFrame:
    """Return one finding per row and failed check, sharing one scan per feed and scope.

    Pass ``tables`` to reuse materialized evidence.
    """
    if not checks:
        raise ValueError("Name at least one check")
    is_full_run = tables is None
    tables = _build_evidence_tables(feeds, checks) if is_full_run else tables
    check_groups: dict[tuple[View, Condition | None], list[Check]] = {}
    for chk in checks:
        check_groups.setdefault((chk.feed, chk.scope), []).append(chk)

    def evaluate_group(group: Sequence[Check]) -> DataFrame:
        df, group_tables = group[0].rows(feeds), dict(tables)
        if is_full_run and is_large(df):
            prunable_evidence = [
                item for item in get_required_evidence(group) if item.summarize_for
            ]
            group_tables |= {
                item: item.summarize_for(feeds, df) for item in prunable_evidence
            }
            df, group = _evaluate_by_key(feeds, df, group, group_tables)
        return _explode_failures(
            _join_evidence(feeds, df, group, group_tables), group, feeds.rules
        )

    return union_findings(map(evaluate_group, check_groups.values()), schema)


def with_check_results(feeds: Feeds, checks: Sequence[Check]) -> DataFrame:
    """Return all rows of the checks' shared feed, with a result column named after each check."""
    df = checks[0].feed(feeds)
    result_columns = [chk.verdict(feeds.rules).alias(chk.name) for chk in checks]
    enriched_df = _join_evidence(
        feeds, df, checks, _build_evidence_tables(feeds, checks)
    )
    return enriched_df.select(*df.columns, *result_columns)
