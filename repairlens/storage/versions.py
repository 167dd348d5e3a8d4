"""Versioned folders whose contents are replaced atomically.

A writer populates a new numbered subfolder and writes a completion marker last. Readers only see
versions with a marker, so an interrupted job leaves the previous version readable. Earlier versions
are never renamed, overwritten or deleted, which also makes this safe on object stores. Assumes a
single writer per folder at a time.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from repairlens.storage import files

# Output subfolder for in-progress writes. File readers skip names that start with an underscore.
STAGING_DIR = "_staging"

_COMPLETION_MARKER = "_COMPLETE"
_CURRENT_POINTER = "_CURRENT"
_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS + "-*"


@contextmanager
def publish(spark: SparkSession, folder: str, suffix: str = "") -> Iterator[str]:
    """Yield the path of the folder's next version and commit it if the block succeeds.

    If the block fails, only this attempt's subfolder is deleted.
    """
    all_versions = files.matching(spark, f"{folder}/{_VERSION_GLOB}")
    last_number = (
        int(posixpath.basename(all_versions[-1])[1 : _VERSION_DIGITS + 1])
        if all_versions
        else 0
    )
    path = f"{folder}/v{last_number + 1:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}{suffix}"
    try:
        yield path
    except Exception:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        raise
    files.create_marker(spark, f"{path}/{_COMPLETION_MARKER}")


@contextmanager
def publish_from(spark: SparkSession, staging: str, folder: str) -> Iterator[str]:
    """Like :func:`publish`, but for folders whose readers do not check the completion marker.

    The version is written under ``staging``, which must be on the same file system, and moved into
    place once complete, so even a killed job leaves no partial files in the folder. The folder's
    ``_CURRENT`` file points to the latest version.
    """
    staged_path = f"{staging}/{uuid.uuid4().hex}"
    try:
        yield staged_path
        with publish(spark, folder) as path:
            files.move(spark, staged_path, path)
        files.write(
            spark, f"{folder}/{_CURRENT_POINTER}", posixpath.basename(path).encode()
        )
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staged_path)
        file_system.delete(hadoop_path, True)


def list_complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """List all complete versions, oldest first. ``folder`` may be a glob pattern."""
    markers = files.matching(spark, f"{folder}/{_VERSION_GLOB}/{_COMPLETION_MARKER}")
    return [posixpath.dirname(marker) for marker in markers]


def current(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    return max(list_complete_versions(spark, folder), default=None)


def get_current_versions_by_name(spark: SparkSession, parent: str) -> dict[str, str]:
    """Return the latest complete version of each subfolder of ``parent``, keyed by its name."""
    return {
        posixpath.basename(posixpath.dirname(version)): version
        for version in list_complete_versions(spark, f"{parent}/*")
    }


def list_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the versions, complete or not, that are older than their folder's current version.

    ``folder`` may be a glob pattern. Newer incomplete versions may be in progress and are excluded.
    """
    latest_by_folder = {
        posixpath.dirname(path): path for path in list_complete_versions(spark, folder)
    }
    all_versions = files.matching(spark, f"{folder}/{_VERSION_GLOB}")
    return [
        path
        for path in all_versions
        if path < latest_by_folder.get(posixpath.dirname(path), "")
    ]
