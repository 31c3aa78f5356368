"""Near-duplicate documents by SimHash and pivot distance tables.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it.  Fingerprints within a few bits of each other are
linked, and links are followed to whole groups.

By the triangle inequality, two fingerprints within k bits of each other have
distances to any third fingerprint (a pivot) that differ by k at most.  The
distances to a fixed set of pivots are computed once per fingerprint; a pair
whose largest coordinate difference exceeds k is discarded, and only the
rest are compared bit by bit.  So that pairs need not be tried all against
all, fingerprints first meet in buckets: cut into k + 1 bands, two
fingerprints within k bits agree on one band whole, and cutting the other
bits the same way they agree on a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import partitions, read_documents, utf8, whole_groups
from lograft.operators.components import connected_components
from lograft.session import materialize, ship_package

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 12, np.uint64)
# Buckets above this many fingerprints are cut into tiles that pair up.
TILE_ROWS = 20_000


def simhash(text: bytes, shingle: int = 3) -> int:
    """SimHash over word shingles, repeats included, as an unsigned 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case.  A text
    shorter than a shingle counts as one; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


def _bits(low: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))


def _bands(distance: int) -> list[Column]:
    """Bucket keys: band i whole, and part j of the remaining bits whole."""
    n = distance + 1
    cuts = [64 * i // n for i in range(n + 1)]
    keys = []
    for i in range(n):
        rest = [b for b in range(64) if not cuts[i] <= b < cuts[i + 1]]
        for j in range(n):
            part = rest[len(rest) * j // n:len(rest) * (j + 1) // n]
            # The part may lie on both sides of band i; each side is a plain run of bits.
            runs = [[b for b in part if b < cuts[i]], [b for b in part if b >= cuts[i]]]
            values = [_bits(cuts[i], cuts[i + 1] - cuts[i]), *[_bits(r[0], len(r)) for r in runs if r]]
            keys.append(F.xxhash64(F.lit(i * n + j), *values))
    return keys


def linked_in_groups(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket which are connected within it.

    Rows of a bucket are ordered by their distance to the first pivot, so each
    row only meets followers within ``distance`` of it.  Returns (fingerprint,
    representative) pairs, at most one per row.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root = np.arange(len(prints))
    active, step = root, 0
    while len(active):
        step += 1
        active = active[active + step < len(prints)]
        other = active + step
        near = (keys[active] == keys[other]) & (table[other, 0] - table[active, 0] <= distance)
        active, other = active[near], other[near]
        open_ = root[active] != root[other]
        a, b = active[open_], other[open_]
        for pivot in range(1, table.shape[1]):
            keep = np.abs(table[a, pivot] - table[b, pivot]) <= distance
            a, b = a[keep], b[keep]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        a, b = a[close], b[close]
        while len(a):
            x, y = root[a], root[b]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, further := root[root]):
                root = further
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return prints[joined], prints[root[joined]]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints within ``distance`` bits.

    Not every such pair is listed, but all that are within reach of each other
    stay connected.  ``prints`` has one long column, ``fingerprint``.
    """
    spark = prints.sparkSession
    ship_package(spark)
    keyed = prints.select("fingerprint", F.explode(F.array(*_bands(distance))).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
             .select(F.col("key").alias("large_key"), F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast("int")
    tiled = (keyed.join(large, F.col("key") == F.col("large_key"), "left")
             .select("fingerprint", "key", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)).alias("met"))
             .select("fingerprint", F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias("key")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            a, b = linked_in_groups(group.column("key").to_numpy(),
                                    group.column("fingerprint").to_numpy().view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (tiled.repartition(partitions(spark), "key").sortWithinPartitions("key")
            .mapInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    doc_id, fingerprint (long), component_id (smallest doc_id of its group).
    NULL and empty texts have fingerprint 0 and are linked like any other.
    A NULL doc_id is never the smallest unless its group has no other.
    """
    ship_package(docs.sparkSession)
    marked = materialize(docs.select("doc_id", fingerprint_column(utf8("text"), shingle).alias("fingerprint")))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(first.select("fingerprint"), distance))
    grouped = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy(F.col("component").alias("of")).agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, F.col("component") == F.col("of")).select("print", "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, at most 3 differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    return (near_duplicates(read_documents(spark, data_dir), shingle=3, distance=3)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))
