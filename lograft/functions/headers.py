"""Split log lines into time, level, thread, logger and message.

Two line formats are in use:

* ``bracket``: ``YYYY-MM-DD HH:MM:SS,mmm LEVEL [THREAD] LOGGER: MESSAGE``
* ``kv``: ``ts=YYYY-MM-DDTHH:MM:SS.mmmZ level=L logger=G msg="M"``

Trailing white space is removed first.  Times are UTC with milliseconds; an
impossible time gives a NULL ``ts`` while the other fields stay set.  Lines of
neither form give NULL everywhere.  Parsing never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import _col, rstrip_ws

# (?s) lets the message span the inner newlines of multi-line entries.
BRACKET_PATTERN = (
    "(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) "
    "([^ ]+) \\[([^\\]]*)\\] ([^ ]+):(?: (.*))?$"
)
KV_PATTERN = (
    "(?s)^ts=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z) "
    "level=([^ ]+) logger=([^ ]+) msg=\"(.*)$"
)
# The same forms up to where the message starts: rlike finds a prefix, so
# validating a line never scans its message.
_BRACKET_PREFIX = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "
    "[^ ]+ \\[[^\\]]*\\] [^ ]+:(?: |\\z)"
)
_KV_PREFIX = "^ts=[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z level=[^ ]+ logger=[^ ]+ msg=\""
# The prefixes again, capturing the level.
_BRACKET_LEVEL = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "
    "([^ ]+) \\[[^\\]]*\\] [^ ]+:(?: |\\z)"
)
_KV_LEVEL = "^ts=[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z level=([^ ]+) logger=[^ ]+ msg=\""
_BRACKET_TS_FORMAT = "yyyy-MM-dd HH:mm:ss,SSSX"
_KV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

HEADER_FIELDS = ("format", "ts", "level", "thread", "logger", "message")


def _after(s: Column, n: Column) -> Column:
    """Text of ``s`` from 1-based position ``n`` to the end."""
    return s.substr(n, F.lit(2147483647))


def parse_header(c: Column | str) -> Column:
    """Struct<format, ts, level, thread, logger, message> of one log line.

    Each form is recognized by one anchored prefix match; the fields are then
    cut out with plain string functions, since a recognized line has a fixed
    layout: single spaces between fields, no spaces in level and logger.
    """
    # The stripped line is bound once through a lambda so the optimizer does
    # not repeat the strip inside every field.
    return F.get(F.transform(F.array(rstrip_ws(_col(c))), _parse_stripped), 0)


def _parse_stripped(s: Column) -> Column:
    kind = F.when(s.rlike(_BRACKET_PREFIX), F.lit(1)).when(s.rlike(_KV_PREFIX), F.lit(2)).otherwise(F.lit(0))
    return F.get(F.transform(F.array(kind), lambda k: _fields(s, k)), 0)


def _fields(s: Column, kind: Column) -> Column:
    is_bracket = kind == 1
    is_kv = kind == 2
    null_s = F.lit(None).cast("string")

    # bracket: 'YYYY-MM-DD HH:MM:SS,mmm LEVEL [THREAD] LOGGER: MESSAGE'
    b_rest = _after(s, F.lit(25))
    b_level = F.substring_index(b_rest, " ", 1)
    b_tail = _after(b_rest, F.length(b_level) + 3)
    b_thread = F.substring_index(b_tail, "]", 1)
    b_y = _after(b_tail, F.length(b_thread) + 3)
    b_tok = F.substring_index(b_y, " ", 1)
    b_logger = b_tok.substr(F.lit(1), F.length(b_tok) - 1)
    b_message = _after(b_y, F.length(b_tok) + 2)

    # kv: 'ts=YYYY-MM-DDTHH:MM:SS.mmmZ level=L logger=G msg="M"'
    k_rest = _after(s, F.lit(29))
    k_level = F.substring_index(_after(k_rest, F.lit(7)), " ", 1)
    k_after = _after(k_rest, F.length(k_level) + 8)
    k_logger = F.substring_index(_after(k_after, F.lit(8)), " ", 1)
    k_msg = _after(k_after, F.length(k_logger) + 14)
    k_msg = F.when(k_msg.endswith('"'), k_msg.substr(F.lit(1), F.length(k_msg) - 1)).otherwise(k_msg)

    fmt = F.when(is_bracket, F.lit("bracket")).when(is_kv, F.lit("kv"))
    ts = (F.when(is_bracket, F.try_to_timestamp(F.concat(s.substr(1, 23), F.lit("Z")), F.lit(_BRACKET_TS_FORMAT)))
          .when(is_kv, F.try_to_timestamp(s.substr(4, 24), F.lit(_KV_TS_FORMAT))))
    level = F.when(is_bracket, b_level).when(is_kv, F.upper(k_level))
    thread = F.when(is_bracket, b_thread).otherwise(null_s)
    logger = F.when(is_bracket, b_logger).when(is_kv, k_logger)
    message = F.when(is_bracket, b_message).when(is_kv, k_msg)
    # named_struct keeps the field names inside the lambda.
    return F.named_struct(F.lit("format"), fmt, F.lit("ts"), ts, F.lit("level"), level,
                          F.lit("thread"), thread, F.lit("logger"), logger, F.lit("message"), message)


def header_level(c: Column | str) -> Column:
    """Level of a log line as :func:`parse_header` gives it (NULL for lines of
    neither form), from one prefix match per form: cheaper when only the
    level is needed."""
    s = rstrip_ws(_col(c))
    bracket = F.regexp_extract(s, _BRACKET_LEVEL, 1)
    kv = F.regexp_extract(s, _KV_LEVEL, 1)
    return F.when(bracket != "", bracket).when(kv != "", F.upper(kv))


def header_format(c: Column | str) -> Column:
    """'bracket', 'kv' or NULL, as :func:`parse_header` gives it."""
    s = rstrip_ws(_col(c))
    return F.when(s.rlike(_BRACKET_PREFIX), F.lit("bracket")).when(s.rlike(_KV_PREFIX), F.lit("kv"))


def header_ts(c: Column | str) -> Column:
    """Log time of a line as :func:`parse_header` gives it (NULL when the line
    has neither form or an impossible time)."""
    s = rstrip_ws(_col(c))
    return (F.when(s.rlike(_BRACKET_PREFIX),
                   F.try_to_timestamp(F.concat(s.substr(1, 23), F.lit("Z")), F.lit(_BRACKET_TS_FORMAT)))
            .when(s.rlike(_KV_PREFIX), F.try_to_timestamp(s.substr(4, 24), F.lit(_KV_TS_FORMAT))))


def first_line(c: Column | str) -> Column:
    """Text before the first newline (the whole text when there is none)."""
    return F.substring_index(_col(c), "\n", 1)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros((F.floor(micros / hour) * hour).cast("long"))


def day_start(ts: Column | str) -> Column:
    """Start of the UTC day holding a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    return F.timestamp_micros((F.floor(micros / day) * day).cast("long"))
