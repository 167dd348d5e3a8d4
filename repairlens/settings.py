"""Options stored in the Spark session config, so they apply to every query in a deployment.

Each field of ``Rules``, ``CsvOptions`` and ``CsvOutput`` can be set as
``spark.repairlens.<field>``, for example ``spark.repairlens.sites=FBN,FPT``.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.repairlens."

Options = TypeVar("Options")


def _parse(raw_value: str, default: object) -> object:
    if isinstance(default, tuple):
        return tuple(raw_value.split(","))
    if isinstance(default, bool):
        if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"Expected true or false, got {raw_value!r}")
        return raw_value.lower() == "true"
    return type(default)(raw_value)


def load_options(spark: SparkSession, options_type: type[Options]) -> Options:
    """Build an options dataclass, overriding its defaults with values from the session config."""
    overrides = {}
    for field in fields(options_type):
        raw_value = spark.conf.get(CONFIG_PREFIX + field.name, None)
        if raw_value is not None:
            overrides[field.name] = _parse(raw_value, field.default)
    return options_type(**overrides)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
