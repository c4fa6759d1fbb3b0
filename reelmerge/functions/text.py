"""Scalar column functions: null markers, lists, white space and relation codes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps mark a missing value with these two characters: backslash, capital N.
NULL_MARKER = "\\N"

# Unicode white space as Python's str.strip() sees it: tab, line feed, vertical
# tab, form feed, carriage return, the file/group/record/unit separators
# U+001C..U+001F, next line U+0085, and every space, line or paragraph
# separator (category Z: space, no-break, ogham, en..hair, line, paragraph,
# narrow no-break, medium mathematical, ideographic).
_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
_STRIP_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+\z"
_INT_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
_SIGNED_INT_PATTERN = rf"^{_SPACE_CLASS}*[+-]?[0-9]+{_SPACE_CLASS}*\z"

# Relation codes of the link table and the names that stand for them.
PRINCIPAL = 1
KNOWN_FOR = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line (CRLF files)."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def null_if_marker(c: Column | str) -> Column:
    """Exactly the null marker becomes NULL; an empty string stays empty."""
    return F.nullif(_col(c), F.lit(NULL_MARKER))


def split_list(c: Column | str) -> Column:
    """Split on commas keeping every item as written; NULL or empty text gives NULL."""
    return F.split(F.nullif(_col(c), F.lit("")), ",", -1)


def strip_space(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; inner text is untouched."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def int_text(c: Column | str) -> Column:
    """True when the text is an optional minus followed by ASCII digits."""
    return _col(c).rlike(_INT_PATTERN)


def decimal_text(c: Column | str) -> Column:
    """True when the text is an optional minus, digits, a dot and digits."""
    return _col(c).rlike(_DECIMAL_PATTERN)


def relation_code(c: Column | str) -> Column:
    """Relation text to its code: 1 principal, 2 known-for, NULL when it names neither.

    Integer text (optional surrounding white space and sign) counts by its
    value; any other text must equal a relation name after upper-casing, with
    its padding kept.
    """
    c = _col(c)
    as_int = strip_space(c).try_cast("bigint")
    by_number = F.when(as_int.isin(PRINCIPAL, KNOWN_FOR), as_int.cast("int"))
    upper = F.upper(c)
    by_name = F.when(upper == F.lit("PRINCIPAL"), F.lit(PRINCIPAL)).when(
        upper == F.lit("KNOWN_FOR"), F.lit(KNOWN_FOR))
    return (F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("int"))
            .when(c.rlike(_SIGNED_INT_PATTERN), by_number)
            .otherwise(by_name))
