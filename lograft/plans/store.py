"""Intermediate tables shared by the reports of one session.

Mining and numbering are the expensive steps.  Their results are written once
as Parquet in the shared checkpoint folder, and every report of the same input
reads only the columns it needs.  New or changed input files make a new table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lograft.session import work_dir
from lograft.sources.tables import content_version

_STORED: dict[tuple, str] = {}


def stored(spark: SparkSession, key: tuple, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``key`` made from the files at path ``source``, built once for each state of them."""
    full = (spark.sparkContext.applicationId, *key, source, content_version(spark, source))
    if full not in _STORED:
        folder = work_dir(spark, str(key[0]))
        build().write.parquet(folder)
        _STORED[full] = folder
    return spark.read.parquet(_STORED[full])


def forget(spark: SparkSession) -> None:
    """Drop this session's stored tables from the lookup."""
    app = spark.sparkContext.applicationId
    for k in [k for k in _STORED if k[0] == app]:
        del _STORED[k]
