"""Make the library importable on a cluster's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tillwise.plans.staging import get_application_folder

_ARCHIVE_NAME = "tillwise-sources.zip"

_shipped_application_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors through the shared folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # If the package is not a directory, it was loaded from a `--py-files` archive the executors already have.
        if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = get_application_folder(spark)
        folder.create_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.path(_ARCHIVE_NAME))
        _shipped_application_ids.add(sc.applicationId)
