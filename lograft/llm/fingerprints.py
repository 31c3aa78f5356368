"""Document fingerprints that survive insertions: content-defined chunks.

A gear hash rolls over the last 32 bytes of a text; where its upper bits are
zero, a chunk may end.  Chunking is normalised: up to the usual size a
boundary needs more zero bits than beyond it, so sizes stay close together.
An edit changes only the chunks around it.  The fingerprint is the set of
chunk digests with their lengths, and the bytes in shared chunks measure how
much of one text another contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import partitions, read_documents
from lograft.session import ship_package

GEAR = np.random.default_rng(42).integers(0, 2**32, 256, np.uint32)
# Chunk sizes in bytes; zero bits that a boundary needs below and above the usual size.
SHORTEST, USUAL, LONGEST = 24, 48, 192
STRICT_BITS, LOOSE_BITS = 6, 4


def chunk_ends(data: bytes) -> list[int]:
    """End positions of the chunks of ``data``."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # each pass doubles the bytes that a hash covers
        rolling[step:] += rolling[:-step] << np.uint32(step)
    loose = np.flatnonzero(rolling >> np.uint32(32 - LOOSE_BITS) == 0) + 1
    strict = loose[rolling[loose - 1] >> np.uint32(32 - STRICT_BITS) == 0].tolist()
    loose = loose.tolist()
    ends, at, size = [], 0, len(data)
    while size - at > SHORTEST:
        s = bisect_left(strict, at + SHORTEST)
        if s < len(strict) and strict[s] < at + USUAL:
            at = strict[s]
        else:
            n = bisect_left(loose, at + USUAL)
            at = min(loose[n] if n < len(loose) else size, at + LONGEST, size)
        ends.append(at)
    if at < size:
        ends.append(size)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The distinct chunks of a text: 56 bits of digest, then 8 bits of length less one."""
    data, at, entries = text.encode(), 0, []
    digest = xxhash.xxh64_intdigest
    for end in chunk_ends(data):
        entries.append(digest(data[at:end]) >> 8 << 8 | end - at - 1)
        at = end
    return np.unique(np.array(entries, np.uint64))


def chunk_bytes(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(255)).sum()) + len(chunks)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of the bytes of ``part`` that lie in chunks of ``whole``; 1 if ``part`` is empty."""
    shared = chunk_bytes(np.intersect1d(part, whole, assume_unique=True))
    return shared / chunk_bytes(part) if len(part) else 1.0


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Containment of both in each other, weighted by their sizes: 1 for equal sets, 0 without a shared chunk."""
    sizes = chunk_bytes(a), chunk_bytes(b)
    if not sum(sizes):
        return 1.0
    return (containment(a, b) * sizes[0] * bool(len(a)) + containment(b, a) * sizes[1] * bool(len(b))) / sum(sizes)


def fingerprint_text(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """Deal out ``docs`` (doc_id, text) so that each row is followed by the next in id order.

    Rows are cut into blocks of neighbouring ids.  The first row of each block
    is repeated at the end of the one before it, and the very first at the
    end of the last; there ``borrowed`` is true.  Partitions hold whole blocks,
    sorted.  A NULL id comes first; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    n = partitions(spark)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("place"))
    keyed = keyed.withColumn("at", F.col("place").cast("double"))
    cuts = sorted(set(keyed.approxQuantile("at", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    splits = [-float("inf"), *cuts, float("inf")]
    if len(splits) > 2:
        blocks = Bucketizer(splits=splits, inputCol="at", outputCol="block").transform(keyed)
    else:
        blocks = keyed.withColumn("block", F.lit(0.0))
    firsts = sorted((r.block, r.place) for r in blocks.groupBy("block").agg(F.min("place").alias("place")).collect())
    targets = {place: firsts[i - 1][0] for i, (_, place) in enumerate(firsts)}
    lent = F.lit(None).cast("double")
    if targets:
        lent = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("place")]
    own = F.struct(F.col("block"), F.lit(False).alias("borrowed"))
    copy = F.struct(lent.alias("block"), F.lit(True).alias("borrowed"))
    copies = F.explode(F.when(lent.isNull(), F.array(own)).otherwise(F.array(own, copy)))
    return (blocks.select("doc_id", "text", "place", copies.alias("c"))
            .select("doc_id", "text", "place", "c.block", "c.borrowed")
            .repartition(n, "block").sortWithinPartitions("block", "borrowed", "place", "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, and measure their likeness.

    ``docs`` needs doc_id and text; NULL counts as empty.  The edited text has its
    last quarter (rounded down, in code points) replaced by the first code
    points of the next document, as many or all that it has; the last document is
    followed by the first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.
    """
    ship_package(docs.sparkSession)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            rows = []
            for doc_id, text, block, borrowed in zip(frame.doc_id, frame.text, frame.block, frame.borrowed):
                if borrowed and held is None:  # a further row with the same first id
                    continue
                chunks = chunk_set(text)
                if held is not None:
                    last_id, last, own = held
                    quarter = len(last) // 4
                    edited = last[:len(last) - quarter] + text[:quarter]
                    changed = chunk_set(edited)
                    rows.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(),
                                 fingerprint_text(own), fingerprint_text(changed), likeness(own, changed),
                                 likeness(own, chunks)))
                held = None if borrowed else (None if pd.isna(doc_id) else int(doc_id), text, chunks)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                              "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs).mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of ``documents`` and of their edited texts."""
    return fingerprint_documents(read_documents(spark, data_dir))
