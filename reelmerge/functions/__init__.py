"""Column functions used by the feed layouts and link operators."""

from reelmerge.functions.text import (
    NULL_MARKER,
    int_text,
    decimal_text,
    null_if_marker,
    relation_code,
    PRINCIPAL,
    KNOWN_FOR,
    split_list,
    strip_space,
    drop_trailing_cr,
)

__all__ = [
    "NULL_MARKER",
    "int_text",
    "decimal_text",
    "null_if_marker",
    "relation_code",
    "split_list",
    "strip_space",
    "drop_trailing_cr",
]
