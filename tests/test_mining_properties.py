"""Distributed mining equals serial mining on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lograft.operators.mining import MinerConfig, mine_templates

from tests.brute import mine

_word = st.sampled_from(["a", "b", "c", "x1", "<*>", "open", "close", "7", "z"])
_message = st.lists(_word, min_size=0, max_size=5).map(" ".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_message, min_size=1, max_size=60), st.integers(min_value=1, max_value=5),
       st.booleans())
def test_sharded_equals_serial(spark, messages, partitions, chunked):
    cfg = (MinerConfig(max_routes=2, hot_leaf_min_lines=3, chunk_lines=4) if chunked
           else MinerConfig(max_routes=2))
    df = spark.createDataFrame([(i + 1, m) for i, m in enumerate(messages)], "seq long, message string")
    got = sorted(tuple(r) for r in mine_templates(df, config=cfg, num_partitions=partitions).select(
        "seq", "change_type", "cluster_key", "cluster_size", "template", "route").collect())
    want = [(w["seq"], w["change_type"], w["cluster_key"], w["cluster_size"], w["template"], w["route"])
            for w in mine(messages, max_routes=2)]
    assert got == want
    assert sum(1 for w in want if w[1] == "cluster_created") == len({w[2] for w in want})
