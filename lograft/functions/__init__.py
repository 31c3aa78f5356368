"""Column functions: built-in Spark expressions, no Python in the row path."""

from lograft.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    mask_dates,
    rstrip_ws,
    strip_log_header,
    tokens,
)

__all__ = ["TOKEN_PATTERN", "WHITESPACE_CLASS", "mask_dates", "rstrip_ws", "strip_log_header", "tokens"]
