"""Downloaded log archives (zip, tar, gzip-compressed tar) as tables.

Archives arrive as rows of a binary-file listing (path, content).  Each
archive is opened in memory inside a task, its format judged from the bytes
(zip first, then gzip holding a tar, then plain tar), and its members are
streamed: nothing is extracted to disk.  An archive is first read to its end;
only a fully readable archive yields lines, so a truncated download yields
an error row instead of a partial set of lines.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lograft.session import ship_package

ZIP, TAR_GZ, TAR, UNKNOWN = "zip", "tar.gz", "tar", "unknown"
_ROWS_PER_BATCH = 8192


def _is_tar_header(block: bytes) -> bool:
    if len(block) < 512:
        return len(block) >= 262 and block[257:262] == b"ustar"
    if block[:512] == b"\0" * 512:
        return True
    try:
        tarfile.TarInfo.frombuf(block[:512], "utf-8", "surrogateescape")
        return True
    except tarfile.HeaderError:
        return False


def detect_format(content: bytes) -> str:
    """'zip', 'tar.gz', 'tar' or 'unknown', judged from the bytes only."""
    if content[:4] in (b"PK\x03\x04", b"PK\x05\x06") or zipfile.is_zipfile(io.BytesIO(content)):
        return ZIP
    if content[:2] == b"\x1f\x8b":
        try:
            start = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(content[:65536], 512)
        except zlib.error:
            return UNKNOWN
        return TAR_GZ if _is_tar_header(start) else UNKNOWN
    return TAR if _is_tar_header(content) else UNKNOWN


def _pieces(member, size: int) -> Iterator[bytes]:
    """The bytes of an open member, about a megabyte at a time."""
    while piece := member.read(1 << 20):
        size -= len(piece)
        yield piece
    if size:
        raise tarfile.ReadError("unexpected end of data")


def iter_members(content: bytes, fmt: str) -> Iterator[tuple[str, Iterator[bytes]]]:
    """(name, pieces of its bytes) of each regular-file member, in archive order.

    The pieces of a member must be read before the next member.
    """
    if fmt == ZIP:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    with zf.open(info) as member:
                        yield info.filename, _pieces(member, info.file_size)
        return
    mode = "r|gz" if fmt == TAR_GZ else "r|"
    with tarfile.open(fileobj=io.BytesIO(content), mode=mode) as tf:
        for info in tf:
            if info.isfile():
                yield info.name, _pieces(tf.extractfile(info), info.size)
    if not _ends_whole(content, fmt):
        raise tarfile.ReadError("the end of the archive is missing")


def _ends_whole(content: bytes, fmt: str) -> bool:
    """Whether a tar ends with its two empty blocks and its gzip stream with a trailer."""
    tail = content[-1024:]
    while fmt == TAR_GZ and content:
        stream = zlib.decompressobj(16 + zlib.MAX_WBITS)
        tail, data = b"", content
        while data and not stream.eof:
            tail = (tail + stream.decompress(data, 1 << 20))[-1024:]
            data = stream.unconsumed_tail
        if not stream.eof:
            return False
        content = stream.unused_data.lstrip(b"\0")
    return len(tail) == 1024 and not any(tail)


def check(content: bytes) -> tuple[str, str | None]:
    """(format, reason): reason is None when every member reads completely."""
    fmt = detect_format(content)
    if fmt == UNKNOWN:
        return fmt, "not a zip or tar archive"
    try:
        for _, pieces in iter_members(content, fmt):
            for _ in pieces:
                pass
    except (tarfile.TarError, zipfile.BadZipFile, EOFError, OSError, zlib.error, ValueError) as exc:
        return fmt, f"unreadable {fmt}: {type(exc).__name__}: {exc}"
    return fmt, None


def split_lines(pieces: Iterator[bytes]) -> Iterator[str]:
    """Lines of a member: UTF-8, split at '\\n' with the '\\n' removed; a final
    '\\n' adds no empty line."""
    begun: list[bytes] = []
    for piece in pieces:
        first, *more = piece.split(b"\n")
        begun.append(first)
        if more:
            yield b"".join(begun).decode("utf-8", "replace")
            for line in more[:-1]:
                yield line.decode("utf-8", "replace")
            begun = more[-1:]
    if rest := b"".join(begun):
        yield rest.decode("utf-8", "replace")


FORMAT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("format", T.StringType()),
                              T.StructField("readable", T.BooleanType()),
                              T.StructField("reason", T.StringType())])
MEMBER_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("format", T.StringType()),
                              T.StructField("member", T.StringType()), T.StructField("bytes", T.LongType()),
                              T.StructField("lines", T.LongType())])
LINE_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
                            T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def _formats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            fmt, reason = check(bytes(content))
            rows.append((path, fmt, reason is None, reason))
        yield pd.DataFrame(rows, columns=["path", "format", "readable", "reason"])


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content)
            fmt, reason = check(content)
            if reason is not None:
                continue
            for name, pieces in iter_members(content, fmt):
                size, lines, last = 0, 0, b"\n"
                for piece in pieces:
                    size, lines, last = size + len(piece), lines + piece.count(b"\n"), piece[-1:]
                rows.append((path, fmt, name, size, lines + (last != b"\n")))
        yield pd.DataFrame(rows, columns=["archive", "format", "member", "bytes", "lines"])


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            content = bytes(content)
            fmt, reason = check(content)
            if reason is not None:
                continue
            buf: list[tuple] = []
            for name, pieces in iter_members(content, fmt):
                for i, line in enumerate(split_lines(pieces), start=1):
                    buf.append((path, name, i, line))
                    if len(buf) >= _ROWS_PER_BATCH:
                        yield pd.DataFrame(buf, columns=["archive", "member", "line_no", "line"])
                        buf = []
            if buf:
                yield pd.DataFrame(buf, columns=["archive", "member", "line_no", "line"])


def read_archive_files(spark, pattern: str, max_bytes_per_task: int = 64 << 20) -> DataFrame:
    """Archive files as (path, modificationTime, length, content) rows.

    Files are read where they lie, at most ``max_bytes_per_task`` of files per
    task (one large archive per task), so no archive bytes are shuffled.
    Pass the result to the functions below with ``spread=False``.  A single
    file is limited to 2 GiB by the binary-file source.
    """
    return (spark.read.format("binaryFile")
            .option("maxPartitionBytes", str(max_bytes_per_task))
            .load(pattern))


def _spread(archives: DataFrame, spread: bool = True) -> DataFrame:
    """One archive per task where possible: archives are few and large.

    A table that packs many archives into few files is spread by path (the
    archive bytes move once); file listings already read one archive per
    task and are used as they are.
    """
    ship_package(archives.sparkSession)
    src = archives.select("path", "content")
    if not spread:
        return src
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return src.repartition(n, "path")


def archive_formats(archives: DataFrame, spread: bool = True) -> DataFrame:
    """(path, format, readable, reason) per archive."""
    return _spread(archives, spread).mapInPandas(_formats, FORMAT_SCHEMA)


def archive_members(archives: DataFrame, spread: bool = True) -> DataFrame:
    """(archive, format, member, bytes, lines) per regular-file member of readable archives."""
    return _spread(archives, spread).mapInPandas(_members, MEMBER_SCHEMA)


def archive_lines(archives: DataFrame, spread: bool = True) -> DataFrame:
    """(archive, member, line_no, line) for every line of every readable archive."""
    return _spread(archives, spread).mapInPandas(_lines, LINE_SCHEMA)
