"""Distribution of this library to the executors' Python workers."""

from __future__ import annotations

import io
import threading
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import wardbook
from wardbook.llm.files import as_uri, publish
from wardbook.sources.storage import create_scratch_folder

_ARCHIVE = "wardbook-sources.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and ship them to executors via shared storage, once per application.

    Skipped if the library was imported from an archive, as `--py-files` has already distributed it.
    """
    package_dir = Path(wardbook.__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        folder_uri = as_uri(spark, create_scratch_folder(spark, "library"))
        with publish(folder_uri, _ARCHIVE) as file:
            file.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder_uri}/{_ARCHIVE}")
        _shipped_contexts.add(spark.sparkContext)
