"""Headerless one-column CSV word records under a strict declared schema.

A record is one CSV line: comma separated, fields optionally quoted with
double quotes, a doubled quote standing for one quote.  The declared schema
has a single field ``word``, so a record of two fields is rejected rather
than cut down, and an unterminated quote is rejected rather than read on.
Classification is one anchored regex per case, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV field: a quoted field (doubled quotes inside) or an unquoted run
# without commas and quotes.  Possessive quantifiers keep long records from
# exhausting the regex engine's stack.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = f"(?s)^{_FIELD}(?:,{_FIELD})*+$"
_ONE_QUOTED = '(?s)^"((?:[^"]++|"")*+)"$'
_ONE_PLAIN = '(?s)^[^,"]*+$'

WRONG_FIELD_COUNT = "wrong field count"
MALFORMED_QUOTE = "malformed quote"


def parse_word_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Add ``word`` and ``error`` to non-empty records; empty records are dropped."""
    r = F.col(record)
    quoted = r.rlike(_ONE_QUOTED)
    plain = r.rlike(_ONE_PLAIN)
    word = (F.when(quoted, F.regexp_replace(F.regexp_extract(r, _ONE_QUOTED, 1), '""', '"'))
            .when(plain, r))
    error = (F.when(quoted | plain, F.lit(None).cast("string"))
             .when(r.rlike(_RECORD), F.lit(WRONG_FIELD_COUNT))
             .otherwise(F.lit(MALFORMED_QUOTE)))
    return df.filter(F.length(r) > 0).withColumn("word", word).withColumn("error", error)


def valid_words(df: DataFrame, record: str = "record") -> DataFrame:
    """Records that hold exactly one field, unquoted into ``word``."""
    return parse_word_records(df, record).filter(F.col("error").isNull())


def read_word_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read headerless CSV word files with the declared schema ``word STRING``.

    ``strict`` fails the job on the first malformed record (FAILFAST);
    otherwise use :func:`parse_word_records` on the raw lines to keep and
    quarantine the malformed ones.
    """
    if strict:
        return (spark.read.schema("word STRING").option("mode", "FAILFAST")
                .option("header", "false").csv(path))
    lines = spark.read.text(path).select(
        F.input_file_name().alias("path"), F.col("value").alias("record"))
    return parse_word_records(lines)


def quarantine(df: DataFrame) -> DataFrame:
    """Rejected records with their position and reason."""
    return df.filter(F.col("error").isNotNull()).select("path", "row_no", "record", "error")
