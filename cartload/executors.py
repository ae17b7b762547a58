"""Make this package importable by Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cartload.sources import files
from cartload.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to all current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = files.qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    files.create_file(spark, zip_path, zip_buffer.getvalue())
    files.remove_at_exit(spark, zip_path)
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
