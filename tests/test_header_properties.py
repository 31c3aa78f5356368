"""Header parsing agrees with full-regex matching on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lograft.functions.headers import parse_header

from tests.brute import parse_header as regex_reading

_piece = st.sampled_from(["INFO", "WARN", "a.B", "x:y", "", " ", "  ", ":", ": ", "]", "[", "[t]", "[a b]",
                          "\t", "\n", "msg", '"', 'msg="', "level=", "logger=", "é", "　"])
_line = st.one_of(
    st.builds(lambda lvl, th, lg, msg: f"2024-03-01 00:01:19,567 {lvl} [{th}] {lg}:{msg}",
              st.text(st.sampled_from("AB: []x"), max_size=4), st.text(st.sampled_from("ab ]["), max_size=4),
              st.text(st.sampled_from("ab.: "), max_size=4), st.text(st.sampled_from('ab :"\n '), max_size=6)),
    st.builds(lambda lvl, lg, msg: f"ts=2024-03-01T00:09:03.224Z level={lvl} logger={lg} msg=\"{msg}",
              st.text(st.sampled_from("ab ="), max_size=3), st.text(st.sampled_from("ab. "), max_size=3),
              st.text(st.sampled_from('ab "\n'), max_size=5)),
    st.lists(_piece, max_size=6).map("".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=40))
def test_parse_header_matches_regex_reading(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [tuple(r) for r in df.select(parse_header("s").alias("h")).select(
        "h.format", "h.level", "h.thread", "h.logger", "h.message").collect()]
    assert got == [regex_reading(x) for x in lines]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=40))
def test_header_level_matches_parse(spark, lines):
    from lograft.functions.headers import header_level

    df = spark.createDataFrame([(x,) for x in lines], "s string")
    got = [tuple(r) for r in df.select(header_level("s"), parse_header("s").getField("level")).collect()]
    assert all(a == b for a, b in got)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=40))
def test_header_format_and_time_match_parse(spark, lines):
    from lograft.functions.headers import header_format, header_ts

    df = spark.createDataFrame([(x,) for x in lines], "s string")
    h = parse_header("s")
    rows = df.select(header_format("s"), h.getField("format"), header_ts("s"), h.getField("ts")).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in rows)
