"""Removes passages that an earlier document already has.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id goes.  Sorting the suffixes of a whole corpus would
move many times its size, so no suffixes are sorted: repeats are found by equal
hashes at sampled grams.  Of the 16-byte grams within any ``length`` bytes, the
one with the smallest hash is sampled.  The choice depends on those bytes alone,
so two equal strings are sampled at the same place, and it is enough to compare
strings around equal samples.

1. Neighbouring strings with the same sample form a run.  Runs meet in the
   bucket of their gram, grouped by a hash of all their bytes.  A run equal
   to one of an earlier document is repeated as a whole.  Each task first
   settles the equal runs of its own documents, so a passage that many documents
   share sends one run per 12 MB of text.
2. Runs that only start alike are ties.  Their bytes are fetched and the
   64-bit hashes of their strings compared, again one bucket at a time.
   Grams that stand in very many places would overfill their bucket; each
   string around them is a run of its own, in the bucket of all its bytes.
3. The repeated strings return to their documents, whose other bytes are kept.

Runs and texts travel as compressed Arrow batches, one row per task and target.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import partitions, read_documents, utf8
from lograft.session import materialize, ship_package

GRAM = 16
# Longer texts are sampled in parts of this many strings.
PART = 1 << 19
_RANDOM = np.random.default_rng(42)
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = int(_RANDOM.integers(1, 2**62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUNS, _TEXTS, _TIES, _SETTLED = range(4)
# Share of the documents in which frequent grams are counted; it only decides where runs meet.
_COUNTED = 64
_ROUTED = "target int, kind int, payload binary"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _join_hashes(left: np.ndarray, right: np.ndarray, width: int, size: int) -> np.ndarray:
    """Hashes of strings made of a left part and a right part of ``width`` bytes, at ``size`` places."""
    return left[:size] * _power(width) + right[:size]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of the ``length`` bytes from each position on."""
    result, done, double, width = None, 0, _BYTES[data], 1
    while True:
        if length & width:
            size = len(data) - done - width + 1
            result = double if result is None else _join_hashes(result, double[done:], width, size)
            done += width
        if done == length:
            return result
        double = _join_hashes(double, double[width:], width, len(double) - width)
        width *= 2


def runs_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a text: first string, number of strings, gram hash, hash of all bytes."""
    grams = string_hashes(data, GRAM)
    grams = (grams ^ grams >> np.uint64(29)) * _MIX
    low = np.uint64((1 << 20) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    sample = least & low
    first = np.concatenate(([0], np.flatnonzero(sample[1:] != sample[:-1]) + 1))
    count = np.diff(np.append(first, len(sample)))
    steps = np.full(len(data), _BASE, np.uint64)
    steps[0] = 1
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * np.cumprod(steps))))
    whole = (sums[first + count + length - 1] - sums[first]) * np.cumprod(back)[first]
    return first, count, (grams[sample[first].astype(np.int64)] >> np.uint64(32)).astype(np.uint32), whole


def split_runs(data: np.ndarray, length: int, runs: tuple[np.ndarray, ...], frequent: np.ndarray) -> tuple:
    """``runs`` of a text, those at a gram of ``frequent`` (sorted) as runs of one string each."""
    first, count, gram, whole = runs
    at = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
    split = frequent[at] == gram
    if not split.any():
        return runs
    sizes = count[split]
    single = np.arange(sizes.sum()) + np.repeat(first[split] - (np.cumsum(sizes) - sizes), sizes)
    hashes = string_hashes(data, length)[single]
    own = ((hashes ^ hashes >> np.uint64(29)) * _MIX >> np.uint64(32)).astype(np.uint32)
    return tuple(np.concatenate((old[~split], new)) for old, new in
                 zip(runs, (single, np.ones(len(single), count.dtype), own, hashes)))


def _pack(columns: dict[str, object]) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def _route(kind: int, targets: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> Iterator[pa.RecordBatch]:
    """One row per target with its share of ``columns``."""
    targets = targets.astype(np.int64)
    order = np.argsort(targets, kind="stable")
    ends = np.flatnonzero(np.diff(targets[order], append=-1)) + 1
    start = 0
    for end in ends.tolist():
        own = order[start:end]
        start = end
        payload = _pack({k: v.take(pa.array(own)) if isinstance(v, pa.Array) else v[own] for k, v in columns.items()})
        yield pa.RecordBatch.from_pydict({"target": pa.array([targets[own[0]]], pa.int32()),
                                          "kind": pa.array([kind], pa.int32()), "payload": pa.array([payload])})


def _per_target(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    for batch in batches:
        for target, kind, payload in zip(*(c.to_pylist() for c in batch.columns)):
            yield target, kind, _unpack(payload)


def _columns(tables: list[pa.Table], *names: str) -> list[np.ndarray]:
    whole = pa.concat_tables([t.select(names) for t in tables])
    return [whole.column(n).to_numpy() for n in names]


def _home(doc: np.ndarray, check: np.ndarray, n: int) -> np.ndarray:
    """Target of a document; ``check`` tells apart texts under one id."""
    return ((doc.astype(np.uint64) * _MIX ^ check.astype(np.uint64) * _MIX) >> np.uint64(33)).astype(np.int64) % n


def _meet(n: int, *parts: DataFrame) -> DataFrame:
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    return together.repartition(n, "target").sortWithinPartitions("target", "kind")


def _texts_with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes, tuple[np.ndarray, ...]]]:
    """Each text of a target with its runs: (doc, check, text, (first, count, gram))."""
    at, tables, lookup = None, [], None
    for target, kind, table in _per_target(batches):
        if target != at:
            at, tables, lookup = target, [], None
        if kind == _RUNS:
            tables.append(table)
            continue
        if lookup is None:
            none = pa.table({"doc": pa.array([], pa.int64()), "check": pa.array([], pa.uint32()),
                             "first": pa.array([], pa.int32()), "count": pa.array([], pa.int32()),
                             "gram": pa.array([], pa.uint32())})
            doc, check, *runs = _columns([none, *tables], "doc", "check", "first", "count", "gram")
            order = np.lexsort((check, doc))
            doc, check, runs, tables = doc[order], check[order], [r[order] for r in runs], []
            lookup = doc, check, runs
        doc, check, runs = lookup
        for d, c, text in zip(*(table.column(k).to_pylist() for k in ("doc", "check", "text"))):
            a, b = np.searchsorted(doc, [d, d], "left")[0], np.searchsorted(doc, d, "right")
            a, b = a + np.searchsorted(check[a:b], c, "left"), a + np.searchsorted(check[a:b], c, "right")
            yield d, c, text, tuple(r[a:b] for r in runs)


def frequent_grams(keyed: DataFrame, length: int, places: int) -> np.ndarray:
    """Grams sampled in about ``places`` places or more, sorted: at most one for every ``places`` runs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for start in range(0, len(text) - length + 1, PART):
                    gram = runs_of(np.frombuffer(text, np.uint8)[start:start + PART + length - 1], length)[2]
                    grams, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"gram": grams.astype(np.int64), "n": n})

    some = keyed.where(F.pmod(F.xxhash64("doc", F.length("text")), F.lit(_COUNTED)) == 0).select("text")
    counts = some.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * _COUNTED >= places).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy().astype(np.uint32))


def remove_repeats(docs: DataFrame, length: int = 50, frequent: int = 1_000_000) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that an earlier document has too.

    ``docs`` needs doc_id and text; NULL texts count as empty and a NULL id as
    smaller than all others.  Repeats within a document, or between rows with the
    same id, stay.  Strings are judged on the input, not on what is left.
    Grams in about ``frequent`` places or more are spread over all buckets.
    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes), text_crc32 (tells apart rows under one id) and kept (binary,
    the other bytes in order).
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    spark = docs.sparkSession
    ship_package(spark)
    n = partitions(spark)
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("doc"), utf8("text").alias("text"))

    hot = spark.sparkContext.broadcast(frequent_grams(keyed, length, frequent))

    def rows(batches: Iterator[pa.RecordBatch], size: int = 12 << 20) -> Iterator[list[tuple[int, int, bytes]]]:
        held, total = [], 0
        for part in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                held.append((doc, zlib.crc32(text), text))
                total += len(text)
                if total >= size:
                    yield held
                    held.clear()
                    total = 0
        if held:
            yield held

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows(batches):
            doc, check, text = zip(*held)
            doc, check = np.array(doc, np.int64), np.array(check, np.uint32)
            yield from _route(_TEXTS, _home(doc, check, n), {"doc": doc, "check": check,
                                                             "text": pa.array(text, pa.large_binary())})

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in rows(batches):
            found = []
            for doc, check, text in held:
                for start in range(0, len(text) - length + 1, PART):
                    data = np.frombuffer(text, np.uint8)[start:start + PART + length - 1]
                    runs = runs_of(data, length)
                    first, count, gram, whole = split_runs(data, length, runs, hot.value) if len(hot.value) else runs
                    found.append((np.full(len(first), doc), np.full(len(first), check, np.uint32),
                                  (first + start).astype(np.int32), count.astype(np.int32), gram, whole))
            if found:
                held.clear()  # only the runs are needed from here on
                doc, check, first, count, gram, whole = map(np.concatenate, zip(*found))
                found.clear()
                order = np.lexsort((doc, whole))
                new = np.append(True, (np.diff(whole[order]) != 0) | (np.diff(gram[order]) != 0))
                settled = np.zeros(len(doc), bool)
                settled[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
                columns = {"doc": doc, "check": check, "first": first, "count": count, "gram": gram, "whole": whole}
                yield from _route(_RUNS, gram[~settled] % n, {k: v[~settled] for k, v in columns.items()})
                if settled.any():
                    gone = {k: columns[k][settled] for k in ("doc", "check", "first", "count")}
                    yield from _route(_SETTLED, _home(gone["doc"], gone["check"], n),
                                      gone | {"gram": np.zeros(len(gone["doc"]), np.uint32)})

    def bucketwise(settle: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, tables = None, []
            for target, kind, table in _per_target(batches):
                if kind == _SETTLED:
                    yield from _route(_RUNS, np.full(len(table), target), dict(zip(
                        table.column_names, (c.to_numpy() for c in table.columns))))
                    continue
                if target != at and tables:
                    yield from settle(tables)
                    tables = []
                at = target
                tables.append(table)
            if tables:
                yield from settle(tables)
        return run

    def rank(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Settle equal runs; those repeated as a whole, and ties to be compared."""
        doc, gram, whole = _columns(tables, "doc", "gram", "whole")
        order = np.lexsort((doc, whole, gram))
        doc, gram, whole = doc[order], gram[order], whole[order]
        new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
        new_whole = new_gram | np.concatenate(([True], whole[1:] != whole[:-1]))
        of_gram, of_whole = np.cumsum(new_gram) - 1, np.cumsum(new_whole) - 1
        earliest = doc[new_whole][of_whole]
        kinds = np.bincount(of_gram[new_whole])[of_gram]
        starts = np.flatnonzero(new_gram)
        spread = (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts))[of_gram]
        repeated, tied = doc > earliest, (doc == earliest) & (kinds > 1) & spread
        rest = _columns(tables, "check", "first", "count")
        for kind, chosen in ((_RUNS, repeated), (_TIES, tied)):
            own = order[chosen]
            columns = {"doc": doc[chosen], "gram": gram[chosen],
                       **{k: v[own] for k, v in zip(("check", "first", "count"), rest)}}
            if kind == _RUNS:
                columns["gram"] = np.zeros(len(own), np.uint32)
            by_place = np.lexsort((columns["first"], columns["doc"]))
            columns = {k: v[by_place] for k, v in columns.items()}
            if len(own):
                yield from _route(kind, _home(columns["doc"], columns["check"], n), columns)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of tied runs, sent back to their bucket."""
        held = []

        def send() -> Iterator[pa.RecordBatch]:
            doc, check, first, count, gram, text = zip(*held)
            gram = np.array(gram, np.uint32)
            yield from _route(_RUNS, gram % n, {
                "doc": np.array(doc), "check": np.array(check, np.uint32), "first": np.array(first),
                "count": np.array(count), "gram": gram, "text": pa.array(text, pa.large_binary())})

        for doc, check, text, runs in _texts_with_runs(batches):
            for first, count, gram in zip(*(r.tolist() for r in runs)):
                held.append((doc, check, first, count, gram, text[first:first + count + length - 1]))
            if len(held) >= 50_000:
                yield from send()
                held = []
        if held:
            yield from send()

    def compare(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Strings of tied runs that an earlier document has too."""
        doc, check, first, count, gram = _columns(tables, "doc", "check", "first", "count", "gram")
        texts = pa.concat_tables(tables).column("text").to_pylist()
        order = np.argsort(gram, kind="stable")
        cuts = np.flatnonzero(np.diff(gram[order].astype(np.int64), append=-1)) + 1
        start = 0
        found = []
        while start < len(order):  # whole grams, some hundred thousand strings at a time
            reach = np.searchsorted(cuts, start + 20_000)
            end = int(cuts[min(reach, len(cuts) - 1)])
            own, start = order[start:end], end
            data = np.frombuffer(b"".join([texts[i] for i in own]), np.uint8)
            sizes = count[own] + length - 1
            run = np.repeat(np.arange(len(own)), count[own])
            inside = np.arange(len(run)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
            hashes = string_hashes(data, length)[(np.cumsum(sizes) - sizes)[run] + inside]
            by = np.lexsort((doc[own][run], hashes, gram[own][run]))
            g, h, d = gram[own][run][by], hashes[by], doc[own][run][by]
            new = np.concatenate(([True], (g[1:] != g[:-1]) | (h[1:] != h[:-1])))
            late = by[d > d[new][np.cumsum(new) - 1]]
            late.sort()
            if len(late):
                run, inside = run[late], inside[late]
                new = np.concatenate(([True], (run[1:] != run[:-1]) | (inside[1:] != inside[:-1] + 1)))
                begin = np.flatnonzero(new)
                own = own[run[begin]]
                found.append((doc[own], check[own], (first[own] + inside[begin]).astype(np.int32),
                              np.diff(np.append(begin, len(late))).astype(np.int32)))
        if found:
            doc, check, first, count = map(np.concatenate, zip(*found))
            yield from _route(_RUNS, _home(doc, check, n), {
                "doc": doc, "gram": np.zeros(len(doc), np.uint32), "check": check, "first": first, "count": count})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows_out() -> pa.RecordBatch:
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "text_crc32", "kept"]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

        for doc, check, text, (first, count, _) in _texts_with_runs(batches):
            edges = np.zeros(len(text) + 1, np.int32)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + count + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            held.append((None if doc == -(2**63) else doc, len(text), len(text) - len(kept), spans, check, kept))
            size += len(kept)
            if size >= 4 << 20:
                yield rows_out()
                held, size = [], 0
        if held:
            yield rows_out()

    texts = keyed.mapInArrow(pack_texts, _ROUTED)
    ranked = materialize(_meet(n, keyed.mapInArrow(sample, _ROUTED)).mapInArrow(bucketwise(rank), _ROUTED))
    repeated = ranked.where(F.col("kind") == _RUNS)
    ties = ranked.where(F.col("kind") == _TIES).withColumn("kind", F.lit(_RUNS))
    compared = _meet(n, _meet(n, texts, ties).mapInArrow(fetch, _ROUTED)).mapInArrow(bucketwise(compare), _ROUTED)
    return _meet(n, texts, repeated, compared).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, text_crc32 long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without 50-byte repeats of earlier ones, as a digest."""
    return remove_repeats(read_documents(spark, data_dir), 50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
