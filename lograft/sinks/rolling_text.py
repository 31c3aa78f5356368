"""Rolling text files with a chosen name prefix and suffix.

A Python data source: every task writes its rows, one string per line, into
staged part files that roll over after ``max_records`` rows; the commit on
the driver gives them their final names ``<prefix>-<batch>-<n><suffix>``.
Files go through ``pyarrow.fs``, so the folder may be local or on a
distributed file system.  Every micro-batch starts new files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceStreamWriter, DataSourceWriter,
                                    WriterCommitMessage)

FORMAT_NAME = "lograft_rolling_text"


@dataclass
class _Staged(WriterCommitMessage):
    files: list


def _fs(path: str):
    """A pyarrow file system and the path inside it; Hadoop-style ``file:/x``
    and bare local paths are read as local files."""
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    elif "://" not in path:
        path = "file://" + path
    return fs.FileSystem.from_uri(path)


class _Writer:
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.prefix = options.get("prefix", "part")
        self.suffix = options.get("suffix", ".log")
        self.max_records = int(options.get("max_records", 100000))
        self.batch = options.get("batch_id", "0")

    def write(self, iterator) -> _Staged:
        filesystem, root = _fs(self.path)
        staging = f"{root}/_staging"
        filesystem.create_dir(staging, recursive=True)
        files, out, rows = [], None, 0
        task = uuid.uuid4().hex
        try:
            for row in iterator:
                if out is None or rows >= self.max_records:
                    if out is not None:
                        out.close()
                    name = f"{staging}/{task}-{len(files):05d}"
                    out = filesystem.open_output_stream(name)
                    files.append(name)
                    rows = 0
                value = row[0]
                out.write(("" if value is None else str(value)).encode("utf-8") + b"\n")
                rows += 1
        finally:
            if out is not None:
                out.close()
        return _Staged(files)

    def _finish(self, messages, batch) -> None:
        filesystem, root = _fs(self.path)
        staged = sorted(f for m in messages if m is not None for f in m.files)
        for i, src in enumerate(staged):
            filesystem.move(src, f"{root}/{self.prefix}-{batch}-{i:05d}{self.suffix}")

    def _drop(self, messages) -> None:
        filesystem, _ = _fs(self.path)
        for m in messages:
            for f in (m.files if m is not None else []):
                filesystem.delete_file(f)


class _BatchWriter(_Writer, DataSourceWriter):
    def commit(self, messages) -> None:
        self._finish(messages, self.batch)

    def abort(self, messages) -> None:
        self._drop(messages)


class _StreamWriter(_Writer, DataSourceStreamWriter):
    def commit(self, messages, batchId) -> None:
        self._finish(messages, f"{int(batchId):06d}")

    def abort(self, messages, batchId) -> None:
        self._drop(messages)


class RollingTextDataSource(DataSource):
    """Options: path, prefix, suffix, max_records, batch_id (batch writes)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema, overwrite):
        return _BatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options)


def register(spark) -> None:
    """Make ``format('lograft_rolling_text')`` available in this session."""
    from lograft.session import ship_package

    ship_package(spark)
    spark.dataSource.register(RollingTextDataSource)
