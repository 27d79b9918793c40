"""Makes this package importable in Python workers, which may run on other machines."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends the package's source to all executors, once per application."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    name = str(Path(tempfile.mkdtemp(prefix="package-")) / package.name)
    spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", package.parent, package.name))
    _shipped.add(app)
