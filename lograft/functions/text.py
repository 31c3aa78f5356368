"""Text functions shared by the word counts, the tokenizer and the miner.

White space is what Python's ``str.split()`` treats as white space, so tokens
match a plain ``line.split()`` exactly.  Java's ``\\s`` misses most of these
characters, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Python's str.split(), as a Java regex class body:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    "\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)
# The same set as a string of the characters themselves, by code point.
_WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in _WHITESPACE_CODE_POINTS)
# A token is a maximal run of non-white-space characters.
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"
# The message of a line: the text after the first ': ', trailing white space removed.
_MESSAGE_PATTERN = "(?s)^.*?: (.*?)[" + WHITESPACE_CLASS + "]*\\z"
# Four ASCII digits, '-', two digits, '-', two digits: no anchors, no calendar check.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PLACEHOLDER = "<DATETIME>"
HEADER_SEPARATOR = ": "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens; NULL input gives NULL.

    Every white-space character is mapped to a plain space, the text is split
    on that single character and empty pieces are dropped: the same tokens as
    a regex over ``TOKEN_PATTERN``, at a fraction of the cost.
    """
    spaced = F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def rstrip_ws(c: Column | str) -> Column:
    """Drop trailing white space, carriage returns and newlines included."""
    return F.rtrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_log_header(c: Column | str) -> Column:
    """Message of a log line: trailing white space removed, then the text
    after the first ': '.  A line without the separator gives ''.

    One regex pass: the first ': ' can never lie inside the trailing white
    space, so cutting first and trimming after gives the same text.
    """
    return F.regexp_extract(_col(c), _MESSAGE_PATTERN, 1)


def mask_dates(c: Column | str) -> Column:
    """Replace every date-shaped substring with '<DATETIME>', left to right."""
    return F.regexp_replace(_col(c), DATE_PATTERN, DATE_PLACEHOLDER)


def service_of_path(c: Column | str) -> Column:
    """Service named by a log path: the segment after '/var/log/'."""
    got = F.regexp_extract(_col(c), "/var/log/([^/]+)", 1)
    return F.when(got != "", got)


def host_of_path(c: Column | str) -> Column:
    """Host named by a log path: the segment after the service."""
    got = F.regexp_extract(_col(c), "/var/log/[^/]+/([^/]+)", 1)
    return F.when(got != "", got)


def utf8_or_null(c: Column | str) -> Column:
    """Decode UTF-8 bytes; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def utf8_lenient(c: Column | str) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))
