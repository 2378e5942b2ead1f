"""Making the package importable by Python workers.

Jobs that run Python inside tasks (``applyInPandas``, streaming state) pickle
functions of this package by reference, so every executor must be able to
import it. A deployment ships it with ``--py-files``; otherwise the first such
job zips the package once per Spark context and adds it with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    if any(os.path.basename(p).startswith("hourglass") for p in getattr(sc, "_python_includes", []) or []):
        _SHIPPED.add(key)
        return
    folder = tempfile.mkdtemp(prefix="hourglass-pkg-")
    archive = os.path.join(folder, "hourglass.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
