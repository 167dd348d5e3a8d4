"""Data-health checks that reconcile shop-floor repair records with a returns portal, on Spark."""

from repairlens.checks.suite import Suite
from repairlens.plans.daily import run_daily
from repairlens.rules import Rules
from repairlens.sources.csv_files import CsvOptions
from repairlens.sources.extracts import Extracts
from repairlens.sources.feeds import Feeds

__all__ = ["CsvOptions", "Extracts", "Feeds", "Rules", "Suite", "run_daily"]
