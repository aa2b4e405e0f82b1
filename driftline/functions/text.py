"""Text helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace class: tab, LF, VT, FF, CR, U+001C..U+001F and the Unicode space,
# line and paragraph separators other than the no-break spaces U+00A0, U+2007, U+202F.
WHITESPACE = r"\p{javaWhitespace}"


def strip_all_whitespace(text: Column) -> Column:
    """Remove every whitespace character; null stays null."""
    return F.regexp_replace(text, WHITESPACE, "")


def whole_word_pattern(term: str) -> str:
    """A Java regex matching ``term`` with no Unicode letter, digit or underscore on either
    side; callers fold case on both sides first."""
    quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return r"(?u)(?<![\p{L}\p{Nd}_])" + quoted + r"(?![\p{L}\p{Nd}_])"


def contains_any(text: Column, needles: Sequence[str]) -> list[Column]:
    return [text.contains(F.lit(n)) for n in needles]


def nfc(text: Column) -> Column:
    """Unicode NFC normalization of the text."""
    from pyspark.sql import SparkSession

    from driftline.functions.normalize import nfc_udf
    from driftline.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return nfc_udf(text)


def fold(text: Column) -> Column:
    """Case-insensitive comparison form: NFC normalized, then Unicode lower case."""
    return F.lower(nfc(text))
