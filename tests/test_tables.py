"""Tables stored as one file or as a folder of part files read alike."""

import pytest
from pyspark.sql import functions as F

from lograft.plans import streams
from lograft.sources.tables import read_table, stream_table


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_reads_every_part(spark, sf001, scratch, parts):
    read_table(spark, sf001, "log_topic").repartition(parts).write.parquet(f"{scratch}/log_topic.parquet")
    query = (stream_table(spark, scratch, "log_topic").writeStream.format("memory").queryName(f"topic_{parts}")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"topic_{parts}").count() == read_table(spark, sf001, "log_topic").count() > 0


def test_streaming_job_equals_single_file(spark, sf001, scratch):
    for name in ("log_lines", "word_csv"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    many, one = (sorted(map(tuple, streams.word_count_stream(spark, d).collect())) for d in (scratch, sf001))
    assert many == one and one


def test_reports_include_files_that_arrive_later(spark, sf001, scratch):
    from lograft.plans import mining

    table = f"{scratch}/log_lines.parquet"
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").limit(40)
    lines.write.parquet(table)
    assert mining.template_catalog(spark, scratch).agg({"size": "sum"}).first()[0] == 40
    lines.withColumn("path", F.concat(F.lit("later/"), "path")).write.mode("append").parquet(table)
    assert mining.template_catalog(spark, scratch).agg({"size": "sum"}).first()[0] == 80


def test_summary_reads_no_text(spark, sf001):
    from lograft.plans import mining

    plan = mining.mining_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "line:string" not in plan and "template:string" not in plan
