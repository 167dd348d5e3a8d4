"""Distribute this package to the executors for the few jobs that run Python on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from repairlens.storage import files
from repairlens.storage.scratch import make_scratch_path

_ARCHIVE_NAME = "repairlens-code.zip"
_PACKAGE_DIR = Path(__file__).parent.parent
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    If the package was imported from an archive, that archive is assumed to be distributed already.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                entry_name = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, module_path.read_bytes())
        path = f"{make_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write(spark, path, buffer.getvalue())
        sc.addPyFile(path)
