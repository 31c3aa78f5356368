"""Archive format detection, unpacking and errors on hand-made archives."""

from __future__ import annotations

import gzip
import io
import tarfile
import zipfile

from lograft.sources import archives as arc

# Made-up log members for the test archives.
MEMBERS = {"logs/a/app.log.0": b"one\ntwo\n", "logs/b/app.log.1": b"x: y\r\nlast", "logs/c/empty.log": b"",
           "logs/d/big.log": b"".join(b"line %d of a longer member\n" % i for i in range(3000))}


def _tar(gz: bool) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as tf:
        for name, data in MEMBERS.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in MEMBERS.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _table(spark):
    tgz, tar, zp = _tar(True), _tar(False), _zip()
    rows = [("ok.zip.tar.gz", zp), ("ok.tgz", tgz), ("ok.tar", tar), ("cut.tgz", tgz[: len(tgz) // 2]),
            ("cut.zip", zp[: len(zp) - 30]), ("junk.tar.gz", b"not an archive at all" * 40),
            ("plain.gz", gzip.compress(b"just text\n" * 100))]
    return spark.createDataFrame(rows, "path string, content binary")


def test_formats_and_readability(spark):
    got = {r["path"]: (r["format"], r["readable"]) for r in arc.archive_formats(_table(spark)).collect()}
    assert got == {"ok.zip.tar.gz": ("zip", True), "ok.tgz": ("tar.gz", True), "ok.tar": ("tar", True),
                   "cut.tgz": ("tar.gz", False), "cut.zip": ("zip", False), "junk.tar.gz": ("unknown", False),
                   "plain.gz": ("unknown", False)}


def test_lines_and_members(spark):
    df = _table(spark)
    lines = sorted(tuple(r) for r in arc.archive_lines(df).collect())
    want = []
    for archive in ("ok.zip.tar.gz", "ok.tgz", "ok.tar"):
        want += [(archive, "logs/a/app.log.0", 1, "one"), (archive, "logs/a/app.log.0", 2, "two"),
                 (archive, "logs/b/app.log.1", 1, "x: y\r"), (archive, "logs/b/app.log.1", 2, "last")]
        want += [(archive, "logs/d/big.log", i + 1, f"line {i} of a longer member") for i in range(3000)]
    assert lines == sorted(want)
    members = {(r["archive"], r["member"]): (r["bytes"], r["lines"]) for r in arc.archive_members(df).collect()}
    assert members[("ok.tar", "logs/c/empty.log")] == (0, 0)
    assert members[("ok.tgz", "logs/b/app.log.1")] == (10, 2)
    assert sum(v[1] for v in members.values()) == len(lines)


def test_archive_files_read_in_place(spark, scratch):
    import os

    for name, data in [("a.tgz", _tar(True)), ("b.zip", _zip()), ("c.bin", b"junk" * 100)]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    files = arc.read_archive_files(spark, f"{scratch}/*")
    got = {os.path.basename(r["path"]): (r["format"], r["readable"])
           for r in arc.archive_formats(files, spread=False).collect()}
    assert got == {"a.tgz": ("tar.gz", True), "b.zip": ("zip", True), "c.bin": ("unknown", False)}
    assert arc.archive_lines(files, spread=False).count() == 2 * (4 + 3000)


def test_no_cut_that_loses_a_member_is_readable():
    import io
    import tarfile

    from lograft.sources.archives import check

    for mode in ("w", "w:gz"):
        whole = io.BytesIO()
        with tarfile.open(fileobj=whole, mode=mode) as tar:
            for i in range(3):
                info = tarfile.TarInfo(f"logs/{i}.log")
                info.size = 700
                tar.addfile(info, io.BytesIO(b"line\n" * 140))
        data = whole.getvalue()
        assert check(data)[1] is None
        last = 3 * 1536 if mode == "w" else len(data)
        assert all(check(data[:n])[1] is not None for n in range(1, last, 7))
