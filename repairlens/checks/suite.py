"""The suite of checks applied in a run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from repairlens.cases.findings import Findings
from repairlens.checks import standard
from repairlens.checks.framework import Check, run_checks
from repairlens.schemas import RMA_FINDING_SCHEMA, STEP_FINDING_SCHEMA
from repairlens.sources.feeds import Feeds


@dataclass(frozen=True)
class Suite:
    """Checks on steps and portal units, in reporting order. Defaults to the eight daily checks."""

    step_checks: tuple[Check, ...] = (
        standard.check_unknown_operation,
        standard.check_rma_portal_match,
        standard.check_workorder_format,
        standard.check_repair_close_status,
        standard.check_missing_parameters,
        standard.check_late_parameters,
        standard.check_shipped_in_wip,
    )
    rma_checks: tuple[Check, ...] = (standard.check_open_rma_present,)

    def __post_init__(self) -> None:
        if not (self.step_checks and self.rma_checks):
            raise ValueError("A suite needs at least one step check and one RMA check")
        if len(set(self.names_by_label.values())) < len(self.checks):
            raise ValueError(
                "Every check of a suite needs its own name and its own label"
            )

    @property
    def checks(self) -> tuple[Check, ...]:
        """All checks."""
        return self.step_checks + self.rma_checks

    @property
    def history_checks(self) -> tuple[Check, ...]:
        """The checks on the step history, as opposed to the current steps or the portal units."""
        return tuple(
            check for check in self.step_checks if check.feed == standard.STEPS
        )

    @property
    def labels(self) -> list[str]:
        """The labels of all checks."""
        return [check.label for check in self.checks]

    @property
    def names_by_label(self) -> dict[str, str]:
        """A mapping from label to check name."""
        return {check.label: check.name for check in self.checks}

    def named(self, names: Iterable[str]) -> list[Check]:
        """Return the checks with the given names, raising KeyError for an unknown name."""
        checks_by_name = {check.name: check for check in self.checks}
        return [checks_by_name[name] for name in names]

    def replacing(self, replacement: Check) -> Suite:
        """Return a copy of this suite with ``replacement`` in place of the same-named check."""

        def replace_check(checks: tuple[Check, ...]) -> tuple[Check, ...]:
            return tuple(
                replacement if check.name == replacement.name else check
                for check in checks
            )

        return Suite(replace_check(self.step_checks), replace_check(self.rma_checks))

    def step_findings(self, feeds: Feeds) -> DataFrame:
        """Return one row per step and failed step check."""
        return run_checks(feeds, self.step_checks, STEP_FINDING_SCHEMA)

    def rma_findings(self, feeds: Feeds) -> DataFrame:
        """Return one row per portal unit and failed RMA check."""
        return run_checks(feeds, self.rma_checks, RMA_FINDING_SCHEMA)

    def findings(self, feeds: Feeds) -> Findings:
        """Return the findings of all checks."""
        return Findings(self.step_findings(feeds), self.rma_findings(feeds))
