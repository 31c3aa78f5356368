"""Tokenizing, word counts, their changelogs and console rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions.text import tokens

# Changelog steps expanded by one task at most; larger words are split into
# chunks that are spread before they are expanded.
CHANGELOG_CHUNK = 1 << 20


def split_words(df: DataFrame, text: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based) and ``token``.

    Rows whose text is NULL, empty or all white space give no rows.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    exploded = df.select(*keep, F.posexplode(tokens(text_col)).alias("_pos", "token"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def word_count(df: DataFrame, text: str | Column) -> DataFrame:
    """(word, count) over every token of ``text``; partial counts are merged
    before the shuffle, so a hot word costs one row per map task."""
    text_col = F.col(text) if isinstance(text, str) else text
    words = df.select(F.explode(tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def changelog(counts: DataFrame, word: str = "word", count: str = "count",
              previous: str | None = None) -> DataFrame:
    """Every change a running count passes through on its way to ``count``.

    A word counted n times yields 2n-1 rows: step 1 is ``+I`` 1; for
    k = 2..n, step 2k-2 is ``-U`` k-1 and step 2k-1 is ``+U`` k.  The set of
    rows depends only on the final counts, so it is built from them.  With
    ``previous`` (the count already emitted, NULL or 0 for none) only the
    steps after it are produced.  Steps are expanded in chunks so one
    frequent word does not land in one task.  The number of tasks is given, as
    the chunks are too small for Spark to see how many rows they become.
    """
    last = F.col(count) * 2 - 1
    prev = F.coalesce(F.col(previous), F.lit(0)) if previous else F.lit(0)
    first = F.greatest(prev * 2, F.lit(1)).cast("long")
    chunks = counts.filter(F.col(count) > prev).select(
        F.col(word).alias("word"),
        first.alias("_first"),
        last.alias("_last"),
        F.explode(F.sequence(F.floor((first - 1) / CHANGELOG_CHUNK).cast("long"),
                             F.floor((last - 1) / CHANGELOG_CHUNK).cast("long"))).alias("_chunk"),
    ).repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word", "_chunk")
    lo = F.greatest(F.col("_chunk") * CHANGELOG_CHUNK + 1, F.col("_first"))
    hi = F.least(F.col("_chunk") * CHANGELOG_CHUNK + CHANGELOG_CHUNK, F.col("_last"))
    steps = chunks.select("word", F.explode(F.sequence(lo, hi)).alias("step"))
    op = (F.when(F.col("step") == 1, F.lit("+I"))
          .when(F.col("step") % 2 == 0, F.lit("-U"))
          .otherwise(F.lit("+U")))
    value = F.when(F.col("step") % 2 == 0, F.col("step") / 2).otherwise((F.col("step") + 1) / 2)
    return steps.select("word", F.col("step").cast("long").alias("step"), op.alias("op"),
                        value.cast("long").alias("count"))


def print_line(op: Column, *fields: Column) -> Column:
    """Render a change row the way a print sink does: ``+I[a, 1]``.

    NULL fields print as ``null``.
    """
    parts = [F.coalesce(f.cast("string"), F.lit("null")) for f in fields]
    body = F.concat_ws(", ", *parts)
    return F.concat(op, F.lit("["), body, F.lit("]"))
