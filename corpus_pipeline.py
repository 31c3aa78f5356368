"""From raw documents to packed training batches.

Five stages, each working on all that the one before kept: documents in no
known language go, one document of each near-duplicate group stays, passages
that an earlier document has are cut out, documents containing benchmark items
go, and the rest is packed into padded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import read_documents, valid_text
from lograft.llm.decontamination import remove_leaks
from lograft.llm.language import UNDETERMINED, language_of, train
from lograft.llm.packing import pack_documents
from lograft.llm.repeated_spans import remove_repeats
from lograft.llm.simhash import near_duplicates
from lograft.session import work_dir
from lograft.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is determined; the model learns from their labels.

    Without any label, all documents with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; repeated rows of it once."""
    # Documents without an id are told apart by their text, and come after all others.
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    whole = docs.select(F.coalesce("doc_id", stand_in).alias("own_id"), "text", F.struct("*").alias("row"))
    first = (near_duplicates(whole.select(F.col("own_id").alias("doc_id"), "text"))
             .where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct())
    return (whole.join(first, F.col("own_id") == F.col("first_id"), "left_semi")
            .dropDuplicates(["own_id", "text"]).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes that earlier ones have; those with nothing left go."""
    left = remove_repeats(docs, 50).where("n_removed < n_bytes").select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("left_id"), "text_crc32", valid_text("kept").alias("left_text"))
    unchanged = [c for c in docs.columns if c not in ("text", "n_chars")]
    rest = docs.select(F.struct(*unchanged).alias("row"), F.coalesce("doc_id", F.lit(-(2**63))).alias("own_id"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("own_crc32"))
    joined = rest.join(left, (F.col("own_id") == F.col("left_id")) & (F.col("own_crc32") == F.col("text_crc32")))
    changed = {"text": F.col("left_text"), "n_chars": F.length("left_text").cast("long")}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of padded token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs, folder = read_documents(spark, sf_dir), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
