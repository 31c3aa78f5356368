"""Stored tables kept current by merging batches (upserts) without a table format.

A table lives in versioned folders ``v000001``, ``v000002``...  Each version
holds the full table and the ledger of batch ids merged so far, and becomes
visible only when its ``_COMMITTED`` marker is written, so a failed merge
leaves the previous version in force and is simply retried.  A batch id
already in the ledger is skipped, which makes merges idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_COMMITTED"
_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class MergedTable:
    """A table keyed by ``keys`` whose ``values`` combine with sum, min or max."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 values: Mapping[str, str], schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.values, self.schema = list(keys), dict(values), schema

    def _versions(self) -> list[int]:
        fs, p, jvm = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _MARKER)):
                    out.append(int(name[1:]))
        return sorted(out)

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def table(self) -> DataFrame:
        vs = self._versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self._path(vs[-1])}/table")

    def ledger(self) -> DataFrame:
        vs = self._versions()
        if not vs:
            return self.spark.createDataFrame([], "batch_id string")
        return self.spark.read.schema("batch_id string").parquet(f"{self._path(vs[-1])}/ledger")

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge rows of ``batch`` whose ``batch_id`` column is not yet in the ledger.

        ``batch`` holds the key columns and, per value column, the batch's own
        contribution (already aggregated or not).
        """
        done = self.ledger()
        fresh = batch.join(done, batch[batch_id] == done["batch_id"], "left_anti")
        ids = fresh.select(F.col(batch_id).cast("string").alias("batch_id")).distinct()
        if ids.limit(1).count() == 0:
            return
        self._add(fresh, done.unionByName(ids).distinct())

    def merge_batch(self, batch: DataFrame, batch_id: str) -> None:
        """Merge all rows of ``batch`` under one id, computing them once.

        The rows of a micro-batch update the state of its stream whenever they
        are computed.  If the id is in the ledger, they are computed for that alone.
        """
        done = self.ledger()
        if done.filter(F.col("batch_id") == batch_id).limit(1).count():
            batch.write.format("noop").mode("overwrite").save()
            return
        self._add(batch, done.unionByName(self.spark.createDataFrame([(batch_id,)], "batch_id string")))

    def _add(self, rows: DataFrame, ledger: DataFrame) -> None:
        combine = [_AGGS[how](c).alias(c) for c, how in self.values.items()]
        incoming = rows.groupBy(*self.keys).agg(*combine)
        merged = self.table().unionByName(incoming.select(*self.schema.fieldNames())).groupBy(*self.keys).agg(*combine)
        version = (self._versions() or [0])[-1] + 1
        target = self._path(version)
        merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{target}/table")
        ledger.write.mode("overwrite").parquet(f"{target}/ledger")
        fs, _, jvm = _fs(self.spark, target)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{target}/{_MARKER}")).close()


class WordTotals(MergedTable):
    """Running word totals: (word, count, files), one batch per file path."""

    SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                           T.StructField("files", T.LongType())])

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["word"], {"count": "sum", "files": "sum"}, self.SCHEMA)

    def merge(self, records: DataFrame) -> None:  # records: path, word (valid records)
        from lograft.functions.text import tokens

        per_file = (records.select("path", F.explode(tokens("word")).alias("token"))
                    .groupBy("path", F.col("token").alias("word"))
                    .agg(F.count(F.lit(1)).alias("count"))
                    .withColumn("files", F.lit(1).cast("long")))
        super().merge(per_file, "path")
