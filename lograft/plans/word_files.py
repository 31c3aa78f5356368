"""Word counts over headerless CSV word files (the ``word_csv`` table:
path, row_no, record), their changelogs and stored running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import tokens
from lograft.operators import words
from lograft.sinks.console import print_lines
from lograft.sources.csv_words import parse_word_records, quarantine, valid_words
from lograft.sources.tables import read_table


def word_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_csv")


def csv_word_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty record parsed under ``word STRING``: the word or the reason it was rejected."""
    return parse_word_records(word_csv(spark, data_dir)).select("path", "row_no", "word", "error")


class MalformedRecordError(ValueError):
    """A word record that is not exactly one CSV field, in strict mode."""


def validate_word_records(spark: SparkSession, data_dir: str, quarantine_dir: str, strict: bool = False) -> DataFrame:
    """Write rejected records (path, row_no, record, error) to ``quarantine_dir``
    and return the valid ones.  ``strict`` fails on the first rejected record
    (in (path, row_no) order) instead of passing the valid ones on."""
    records = parse_word_records(word_csv(spark, data_dir))
    bad = quarantine(records)
    if strict:
        first = bad.orderBy("path", "row_no").limit(1).collect()
        if first:
            r = first[0]
            raise MalformedRecordError(f"{r['path']} record {r['row_no']}: {r['error']}")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return records.filter(F.col("error").isNull()).select("path", "row_no", "word")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over the tokens of every valid record."""
    return words.word_count(valid_words(word_csv(spark, data_dir)), "word")


def word_count_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change each running word count passes through: (word, step, op, count).

    :func:`write_word_count_changelog` writes these as change events and the
    rejected records to a quarantine folder.
    """
    return words.changelog(word_counts(spark, data_dir))


def word_count_print_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog printed line by line: ``+I[alpha, 1]``.  Returns what was printed."""
    log = word_count_changelog_job(spark, data_dir)
    printed = log.select("word", "step", words.print_line(F.col("op"), F.col("word"), F.col("count")).alias("line"))
    print_lines(printed, "line")
    return printed


def change_events(changelog: DataFrame) -> DataFrame:
    """Changelog rows as JSON change events: {"data":[{"word","count"}],"type"}.

    ``+I`` and ``+U`` are written as INSERT, ``-U`` as DELETE.
    """
    kind = F.when(F.col("op") == "-U", F.lit("DELETE")).otherwise(F.lit("INSERT"))
    event = F.struct(F.array(F.struct("word", "count")).alias("data"), kind.alias("type"))
    return changelog.select(F.to_json(event).alias("value"))


def write_word_count_changelog(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Run the changelog job: change events to ``out_dir`` (JSON lines) and
    rejected records (path, row_no, record, error) to ``quarantine_dir``."""
    records = parse_word_records(word_csv(spark, data_dir))
    quarantine(records).write.mode("overwrite").parquet(quarantine_dir)
    counts = words.word_count(records.filter(F.col("error").isNull()), "word")
    change_events(words.changelog(counts)).write.mode("overwrite").text(out_dir)


def word_count_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Final stored totals (word, count, files) after merging every file.

    Each file is a batch merged into a stored table keyed by word; a ledger
    of merged paths makes a repeated merge a no-op.  See
    :class:`lograft.operators.upserts.WordTotals`.
    """
    from lograft.operators.upserts import WordTotals
    from lograft.session import work_dir

    store = WordTotals(spark, store_dir or work_dir(spark, "word-totals"))
    store.merge(valid_words(word_csv(spark, data_dir)))
    return store.table()


def word_count_of_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Word counts of a literal list of lines given to the job as a parameter."""
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return df.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
