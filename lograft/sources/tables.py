"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def _is_folder(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.getFileStatus(target).isDirectory()


def content_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a table; differs once files are added, removed or replaced."""
    files, target = _file_system(spark, path)
    summary = files.getContentSummary(target)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(target).getModificationTime()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    A file stream watches a folder.  A table stored as a folder of part files is
    watched itself; for a table that is a single file, the data folder is watched
    with a filter that admits only that file.  The schema is taken from the batch
    reader, as file streams do not infer it.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
