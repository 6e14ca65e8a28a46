"""Tables updated in place by writing committed versions.

A versioned table at ``path`` keeps each attempt at a version in
``path/version=<n>/attempt=<id>`` and records finished versions in ``path/_versions``.  Readers take the newest
committed version, so a write that fails part-way is never seen, and no
file of an older version is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

VERSIONS = "_versions"


def _committed(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest committed version of the table at ``path`` and its attempt, or None if it has none."""
    try:
        versions = spark.read.schema("rows long, attempt string, version long").parquet(os.path.join(path, VERSIONS))
    except AnalysisException:
        return None
    newest = versions.agg(F.max(F.struct("version", "attempt"))).first()[0]
    return None if newest is None else (newest["version"], newest["attempt"])


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version of the table at ``path``, or None if it has none."""
    newest = _committed(spark, path)
    return newest and newest[0]


def read_current(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The newest committed version of table ``name`` stored at ``path``."""
    newest = _committed(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no committed version of {name} at {path}")
    return read_table(spark, os.path.join(path, f"version={newest[0]}", f"attempt={newest[1]}"), name)


def write_version(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path`` and commit it; returns the version.

    An attempt that failed part-way leaves only its own folder behind, so the
    write can simply be tried again.
    """
    previous = current_version(spark, path)
    version = 0 if previous is None else previous + 1
    attempt = uuid.uuid4().hex
    folder = os.path.join(path, f"version={version}", f"attempt={attempt}")
    df.write.parquet(folder)
    commit = spark.createDataFrame([(spark.read.parquet(folder).count(), attempt)], "rows long, attempt string")
    commit.write.parquet(os.path.join(path, VERSIONS, f"version={version}", f"written={attempt}"))
    return version
