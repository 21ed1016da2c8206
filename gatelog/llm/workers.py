"""Running this package's Python code on the executors."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import gatelog

_archives: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions then import it there, which keeps tokenizers and tables made by
    a worker for its later tasks.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _archives:
        folder = _archives[sc.applicationId] = tempfile.TemporaryDirectory(prefix="gatelog-")
        root = os.path.dirname(os.path.dirname(os.path.abspath(gatelog.__file__)))
        sc.addPyFile(shutil.make_archive(os.path.join(folder.name, "gatelog-package"), "zip",
                                         root, "gatelog"))


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
