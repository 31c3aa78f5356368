"""Padded training batches from length buckets of least padding.

Sequences are padded to the length of their bucket.  From a histogram of all
lengths, dynamic programming finds the bucket lengths that add the fewest
padding tokens; within a bucket, sequences form batches of a fixed token
budget.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import read_documents
from lograft.llm.tokens import token_count, tokenizer_file
from lograft.operators.ranking import with_running
from lograft.session import materialize, ship_package


def best_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Ascending bucket lengths, at most ``buckets``, with the least total padding.

    ``least[j]`` is the fewest padded tokens for the ``j`` shortest lengths in
    the buckets so far; one more bucket ends at each length in turn.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    upto = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()])))
    least = np.concatenate(([0], lengths * upto[1:]))
    starts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        found, start = least.copy(), np.zeros(len(least), np.int64)
        for j in range(1, len(least)):
            padded = least[:j] + lengths[j - 1] * (upto[j] - upto[:j])
            start[j] = padded.argmin()
            found[j] = padded[start[j]]
        starts.append(start)
        least = found
    ends, j = [], len(lengths)
    for start in reversed(starts):
        ends.append(int(lengths[j - 1]))
        j = int(start[j])
        if not j:
            break
    if j:
        ends.append(int(lengths[j - 1]))
    return ends[::-1]


def pack_by_length(sequences: DataFrame, buckets: int = 16, max_length: int = 2048,
                   batch_tokens: int = 65_536) -> DataFrame:
    """Assign sequences to padded batches.

    ``sequences`` needs ``doc_id`` and ``n_tokens``.  A sequence longer than
    ``max_length`` is cut into pieces of that length and a rest, so the
    histogram never has more than ``max_length`` entries.  Returns one row per
    piece: doc_id, piece (from 0), start (first token), n_tokens,
    bucket_length, batch (number within the bucket), slot (row of the batch).
    A batch holds ``batch_tokens // bucket_length`` rows, at least one; only
    the last of each bucket may hold fewer.  Sequences without tokens, or with
    NULL for their number, take one row of padding.  Rows are mixed by a hash of
    doc_id and piece; repeated rows each get a slot.
    """
    n = F.coalesce("n_tokens", F.lit(0)).cast("long")
    pieces = (sequences.select("doc_id", n.alias("n"))
              .select("doc_id", "n", F.posexplode(F.sequence(
                  F.lit(0).cast("long"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(max_length).cast("long"))))
              .select("doc_id", F.col("pos").alias("piece"), F.col("col").alias("start"),
                      F.least(F.col("n") - F.col("col"), F.lit(max_length)).alias("n_tokens")))
    pieces = materialize(pieces)
    histogram = {max(r.n_tokens, 1): r["count"] for r in pieces.where("n_tokens > 0").groupBy("n_tokens").count().collect()}
    lengths = best_bucket_lengths(histogram, buckets) or [1]
    bucket = F.array_min(F.filter(F.array(*map(F.lit, lengths)), lambda b: b >= F.col("n_tokens")))
    placed = pieces.withColumns({"bucket_length": bucket, "mix": F.xxhash64("doc_id", "piece")})
    numbered = with_running(placed, ["bucket_length"], ["mix", "doc_id", "piece"], F.lit(1), "place")
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    place = F.col("place") - 1
    return numbered.select("doc_id", "piece", "start", "n_tokens", "bucket_length",
                           F.floor(place / rows).alias("batch"), (place % rows).cast("int").alias("slot"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, **settings) -> DataFrame:
    """Batches of whole documents; every document ends with one end token."""
    ship_package(docs.sparkSession)
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    return pack_by_length(docs.select("doc_id", (token_count(F.col("text"), path) + 1).alias("n_tokens")), **settings)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` in 16 length buckets up to 2,048 tokens, 65,536 tokens a batch."""
    return pack_documents(read_documents(spark, data_dir))
