"""Text splitting and payload decoding as native Column expressions.

The log formats this library reads were produced and parsed by JVM programs
that split with ``String.split(sep)``. That split keeps leading and inner empty
tokens but drops trailing ones, and an empty string yields one empty token.
Spark's ``split`` keeps trailing empties, so :func:`tokenize` rebuilds the JVM
rule from ``regexp_replace`` and ``split`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def literal_pattern(sep: str) -> str:
    """Java regex matching ``sep`` literally (one character or a short text)."""
    if not sep:
        raise ValueError("separator must not be empty")
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in sep)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(col: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator with the JVM ``String.split`` empty-token rules.

    ``''`` gives ``['']``; trailing separators are dropped first and a value made
    only of separators gives ``[]``; leading and inner empty tokens are kept.
    NULL stays NULL.
    """
    c = _col(col)
    pat = literal_pattern(sep)
    if len(sep) == 1:
        # Trimming one character needs no regex.
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{pat})+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), empty)
        .otherwise(F.split(stripped, pat, -1))
    )


def piece(tokens: Column, index: int) -> Column:
    """0-based element of an array, NULL when absent (never an ANSI error)."""
    return F.get(tokens, index)


def decode_payload(col: Column | str, trim: bool = False) -> Column:
    """Binary message body to UTF-8 text; with ``trim``, strip U+0000..U+0020 at both ends.

    Spark's ``trim`` removes only spaces, so the blank-and-control trim is a regex.
    """
    text = _col(col).cast("string")
    if trim:
        text = F.regexp_replace(text, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    return text


def is_ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits (no sign, blanks or other digits)."""
    return col.rlike("^[0-9]+\\z")
