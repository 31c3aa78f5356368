"""Sources registered by name and queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_named_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, then run ``sql``.

    A view over a streaming DataFrame stays a stream, so the same statement
    serves batch and streaming sources.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
