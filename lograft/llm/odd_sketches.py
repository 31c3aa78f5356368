"""Near-duplicate documents by MinHash and odd sketches.

A document is the set of its distinct two-word shingles.  MinHash samples of
that set are used twice.  In bands of six they form bucket keys, and two
documents that share a bucket are candidates.  All samples together are
folded into an odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014): each sample
flips one bit, so equal samples of two documents cancel out and the number of
ones in the XOR of their sketches tells how many samples differ.  Candidates
whose sketches differ too much are dropped, and what is left is confirmed on
the full sets.

Documents with equal sets are collapsed first.  Then every set proposes one
link, to the smallest set it shares a bucket with, which joins most groups at
once.  Groups that still have candidates in each other form a region.  The full
sets of a region meet in one task, or in tiles if they are many, where they are
compared until its groups are joined or told apart.  So no group is expanded
into all its pairs, no link between groups is lost, and the number of Spark jobs
does not depend on how groups hang together.

Two sets with similarity 0.8 share no bucket in one of four million cases
(1 - 0.8^6)^50, and as few similar pairs are dropped by their sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import partitions, read_documents, saved, utf8, whole_groups
from lograft.operators.components import connected_components
from lograft.session import ship_package

BANDS, ROWS = 50, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
# Sketches of sets with similarity 0.8 differ in 95.7 bits on average, with a deviation of 10.3; this is five deviations more.
MOST_BITS = 147
# Members of a bucket that one task compares with each other; larger buckets are dealt into tiles.
TILE_ROWS = 20_000
# The same for full sets, by their number of shingles.
TILE_SHINGLES = 1 << 19
# Close partners of a member that are listed; buckets with more are searched group by group.
PARTNERS = 4

_DRAWN = np.random.default_rng(13)
_FACTORS = _DRAWN.integers(0, 2**32, SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _DRAWN.integers(0, 2**32, SAMPLES, np.uint32)
_BAND_FACTORS = _DRAWN.integers(0, 2**64, (BANDS, ROWS), np.uint64) | np.uint64(1)
_BIT_FACTORS = _DRAWN.integers(0, 2**64, SAMPLES, np.uint64) | np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct two-word shingles; a single word counts as one."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 1:
        first, second = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15), hashes[1:]
        hashes = first ^ (second << np.uint64(32) | second >> np.uint64(32))
    hashes.sort()
    return hashes[np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))]


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of the sampling functions over a set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 2048):
        values = np.multiply.outer(_FACTORS, low[i:i + 2048])
        values += _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    bits = (samples.astype(np.uint64) + np.uint64(1)) * _BIT_FACTORS >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches, keys = [], [], [], []
        for text in batch.column("text"):
            hashes = shingle_set(text.as_py())
            sizes.append(len(hashes))
            if not len(hashes):
                digests.append(None), sketches.append(None), keys.append(None)
                continue
            samples = min_hashes(hashes)
            digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            sketches.append(odd_sketch(samples))
            keys.append((samples.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(1, dtype=np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "source", "n_shingles", "digest", "sketch", "keys"])


def close_pairs(keys: np.ndarray, groups: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, percent: int,
                most: int, tags: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of equal key, different group and similar sketch, for rows sorted by key.

    ``tags`` holds 32 bits of every band key of a row, ``own`` those of the
    bucket it stands in.  Two sets that share several buckets are a pair only
    in the first of them.  Sets whose sizes alone rule out ``percent`` of similarity are no pair.  Returns (first row, second row, whether the first row has more partners);
    each row gets at most ``most`` partners after it.
    """
    n, step = len(keys), 0
    active, given = np.arange(n), np.zeros(n, np.int64)
    found = [(active[:0], active[:0])]
    while len(active):
        step += 1
        active = active[active + step < n]
        active = active[keys[active] == keys[active + step]]
        a = active[groups[active] != groups[active + step]]
        a = a[100 * np.minimum(sizes[a], sizes[a + step]) >= percent * np.maximum(sizes[a], sizes[a + step])]
        a = a[np.bitwise_count(sketches[a] ^ sketches[a + step]).sum(1) <= MOST_BITS]
        a = a[tags[a, (tags[a] == tags[a + step]).argmax(1)] == own[a]]
        given[a] += 1
        a = a[given[a] <= most]
        found.append((a, a + step))
        active = active[given[active] <= most]
    a, b = (np.concatenate(part) for part in zip(*found))
    return a, b, given[a] > most


def _tag(key: Column) -> Column:
    """The low 32 bits of a band key."""
    return F.shiftright(F.shiftleft(key, 32), 32).cast("int")


def links_between(groups: np.ndarray, close: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links between ``groups`` (one per row) that join all those with close rows, directly or through others.

    ``close`` tells which of some rows are close to a given row.  Rows that are joined already are not compared.
    """
    names, own = np.unique(groups, return_inverse=True)
    sizes, now, links = np.bincount(own), own.copy(), []
    order = np.lexsort((own, sizes[own]))  # the largest group comes last and is only compared with others
    for k in range(len(order) - sizes.max()):
        row, later = order[k], order[k + 1:]
        others = later[now[later] != now[row]]
        if len(others):
            for label in np.unique(now[others[close(row, others)]]):
                links.append((names[now[row]], names[label]))
                now[now == label] = now[row]
    return links


def _similar_sketches(sketches: np.ndarray, sizes: np.ndarray, percent: int, row: int, others: np.ndarray) -> np.ndarray:
    alike = 100 * np.minimum(sizes[row], sizes[others]) >= percent * np.maximum(sizes[row], sizes[others])
    return alike & (np.bitwise_count(sketches[row] ^ sketches[others]).sum(1) <= MOST_BITS)


def _dealt(members: DataFrame, most: int) -> DataFrame:
    """Deal the ``members`` (place, node, component, size) of places with several groups into tiles.

    The largest group of a place and all its others are cut into blocks of about
    ``most`` in size.  Two blocks meet in a tile, except two of the largest group,
    so every two rows of different groups meet.  Returns place, node, component, tile.
    """
    total = (members.groupBy("place", "component").agg(F.sum("size").alias("size"))
             .groupBy(F.col("place").alias("at")).agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"),
                                                      F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("at", F.col("main.component").alias("main"), F.ceil(F.col("main.size") / most).alias("of_main"),
                     F.ceil((F.col("size") - F.col("main.size")) / most).alias("of_others")))
    drawn, is_main = F.xxhash64("node"), F.col("component") == F.col("main")
    block = F.when(is_main, F.col("of_others") + F.pmod(drawn, "of_main")).otherwise(F.pmod(drawn, "of_others"))
    met = F.sequence(F.lit(0).cast("long"), F.when(is_main, F.col("of_others")).otherwise(F.col("of_others") + F.col("of_main")) - 1)
    return (members.join(total, F.col("place") == F.col("at")).withColumn("block", block)
            .select("place", "node", "component", "block", F.explode(met).alias("other")).where("block <> other")
            .select("place", "node", "component", F.xxhash64("place", F.least("block", "other"), F.greatest("block", "other")).alias("tile")))


def _tiles(keys: np.ndarray) -> Iterator[slice]:
    """The runs of equal keys."""
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1
    return map(slice, np.append(0, ends[:-1]).tolist(), ends.tolist())


def _sketches(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(group.num_rows, -1)


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _neighbours(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join groups with similar sketches in a bucket.

    ``members`` has place (the bucket's key), node, component and size; ``sketches`` has node, n_shingles,
    sketch and tags.
    """

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "tile"):
            keys, groups, sizes = (group.column(c).to_numpy() for c in ("tile", "component", "n_shingles"))
            sketches = _sketches(group)
            tags = np.frombuffer(b"".join(group.column("tags").to_pylist()), ">i4").reshape(-1, BANDS)
            a, b, more = close_pairs(keys, groups, sketches, sizes, percent, PARTNERS, tags, group.column("own").to_numpy())
            crowded = set(keys[a[more]].tolist())
            once = ~np.isin(keys[a], keys[a[more]])  # crowded buckets give one link for each group they join
            found = list(set(zip(groups[a[once]].tolist(), groups[b[once]].tolist())))
            for tile in _tiles(keys) if crowded else ():
                if keys[tile.start] in crowded:
                    found += links_between(groups[tile], partial(_similar_sketches, sketches[tile], sizes[tile], percent))
            yield _links(found)

    return (_dealt(members, TILE_ROWS).join(sketches, "node")
            .select("tile", "node", "component", "n_shingles", "sketch", "tags", _tag(F.col("place")).alias("own"))
            .repartition(partitions(members.sparkSession), "tile").sortWithinPartitions("tile", "node")
            .mapInArrow(pair_up, "a long, b long"))


def _links_in_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all groups of a region with sets that are similar enough.

    ``members`` has place (the region), node, component and size; ``sets`` has node, n_shingles, sketch and hashes.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "tile", 2_000):
            keys, groups, sizes = (group.column(c).to_numpy() for c in ("tile", "component", "n_shingles"))
            sketches, hashes, found = _sketches(group), group.column("hashes"), []
            for tile in _tiles(keys):
                joined = np.frombuffer(b"".join(hashes[tile.start:tile.stop].to_pylist()), np.uint64)
                numbers = np.unique(joined, return_inverse=True)[1]
                own = np.split(numbers, np.cumsum(sizes[tile])[:-1])
                marked = np.zeros(len(numbers), bool)

                def similar(row: int, others: np.ndarray, tile=tile, own=own, marked=marked) -> np.ndarray:
                    near = _similar_sketches(sketches[tile], sizes[tile], percent, row, others)
                    if near.any():
                        asked = others[near]
                        of = sizes[tile][asked]
                        marked[own[row]] = True
                        shared = np.add.reduceat(marked[np.concatenate([own[i] for i in asked])], np.cumsum(of) - of, dtype=np.int64)
                        marked[own[row]] = False
                        near[near] = 100 * shared >= percent * (len(own[row]) + of - shared)
                    return near

                found += links_between(groups[tile], similar)
            yield _links(found)

    return (_dealt(members, TILE_SHINGLES).join(sets, "node").select("tile", "component", "n_shingles", "sketch", "hashes")
            .repartition(partitions(members.sparkSession), "tile").sortWithinPartitions("tile")
            .mapInArrow(compare, "a long, b long"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("one"), batch.column("other")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("hashes").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("hashes").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (node, source, digest, n_shingles, sketch, tags) with the sets' hashes, made again from one text each."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()).tobytes() for t in batch.column("text")]
            same = [xxhash.xxh3_128_digest(s) == d.as_py() for s, d in zip(sets, batch.column("digest"))]
            names = ["node", "n_shingles", "sketch", "tags"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(sets, pa.binary())],
                                             [*names, "hashes"]).filter(pa.array(same, pa.bool_()))

    return (docs.withColumnRenamed("source", "own").join(wanted, F.col("own") == F.col("source"))
            .select("node", "digest", "n_shingles", "sketch", "tags", "text").dropDuplicates(["node"])
            .mapInArrow(rebuild, "node long, n_shingles long, sketch binary, tags binary, hashes binary"))


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their two-word shingles, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``percent`` may be 80 or more, for which buckets and sketches are laid out.
    Returns one row per input row: doc_id, n_shingles (0 for a text that is
    NULL or has no word), component_id (smallest doc_id of the group; a
    document without words is its own) and kept (doc_id = component_id).  A
    NULL doc_id is only the smallest where a group has no other.  Rows that
    repeat an id get the same result if their texts are equal.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("source"), utf8("text").alias("text"))
    marked = saved(rows.mapInArrow(_describe, "doc_id long, source long, n_shingles long, digest binary, sketch binary, "
                                              "keys array<long>"), "shingle-sets")
    distinct = saved(marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.max_by(F.struct("source", "n_shingles", "sketch", "keys"), "source").alias("one"))
        .select("digest", "first_id", "copies", "one.*", F.monotonically_increasing_id().alias("node")), "distinct-sets")

    keyed = distinct.select("node", F.posexplode("keys").alias("band", "key"))
    # Similar sets meet in many buckets; of those with the same members, the first is enough.
    shared = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"), F.min("band").alias("band"),
                                       F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
              .groupBy("n", "first", "members").agg(F.min_by("key", "band").alias("key")))
    placed = saved(keyed.select("node", "key").join(shared.select("key", "first"), "key"), "shared-buckets")
    tags = F.unhex(F.array_join(F.transform("keys", lambda key: F.lpad(F.hex(key.bitwiseAND(F.lit(2**32 - 1))), 8, "0")), ""))
    nodes = distinct.join(placed.select("node").distinct(), "node", "left_semi")
    sets = saved(_full_sets(rows, nodes.select("node", "source", "digest", "n_shingles", "sketch", tags.alias("tags"))), "full-sets")

    links = _confirmed(placed.groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")).where("a < b"), sets, percent)
    stars = connected_components(links).withColumnRenamed("node", "own")
    component = F.coalesce("component", "node").alias("component")
    in_buckets = placed.join(stars, F.col("node") == F.col("own"), "left").select(
        F.col("key").alias("place"), "node", component, F.lit(1).alias("size"))
    regions = connected_components(_neighbours(in_buckets, sets.drop("hashes"), percent)).select(
        F.col("node").alias("part"), F.col("component").alias("place"))
    in_regions = (sets.select("node", F.col("n_shingles").alias("size")).join(stars, F.col("node") == F.col("own"), "left")
                  .select("node", component, "size").join(regions, F.col("component") == F.col("part"))
                  .select("place", "node", "component", "size"))
    joined = connected_components(_links_in_regions(in_regions, sets, percent)).select(
        F.col("node").alias("part"), F.col("component").alias("whole"))
    groups = (sets.select("node").join(stars, F.col("node") == F.col("own"), "left").select("node", component)
              .join(joined, F.col("component") == F.col("part"), "left")
              .select("node", F.coalesce("whole", "component").alias("component")))

    grouped = distinct.join(groups.withColumnRenamed("node", "own"), F.col("node") == F.col("own"), "left").select(
        F.col("digest").alias("of"), "first_id", "copies", "component", F.coalesce("component", "node").alias("label"))
    smallest = grouped.where("component IS NOT NULL").groupBy(F.col("component").alias("to")).agg(F.min("first_id").alias("least"))
    named = (grouped.where("copies > 1 OR component IS NOT NULL").join(smallest, F.col("label") == F.col("to"), "left")
             .select("of", F.coalesce("least", "first_id").alias("component_id")))
    return (marked.join(named, F.col("digest") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 80 % of their two-word shingles."""
    return similar_documents(read_documents(spark, data_dir), percent=80)
