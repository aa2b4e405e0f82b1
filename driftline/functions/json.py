"""JSON helpers: case-insensitive member access and integral text checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object decoded as a map from member name to member text: strings lose their
# quotes, numbers and nested values keep their JSON text, JSON null becomes null.
TEXT_MAP = "map<string,string>"

# Put behind a text to tell that it was read to its end.
END_MARKER = "end of text"

INTEGRAL_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def numeric(text: Column) -> Column:
    """Text written as a decimal number, as a double; null for anything else, such as ``NaN`` or ``12d``."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _only_value(parts: Column, is_marker: Callable[[Column], Column]) -> Column:
    """The first of exactly two ``parts``, if the second is the marker put after the text.

    ``parts`` is bound once, so that the text behind it is parsed once however often it is looked at.
    """
    return F.get(F.transform(F.array(parts), lambda p: F.when((F.size(p) == 2) & is_marker(F.get(p, F.lit(1))), F.get(p, F.lit(0)))), F.lit(0))


def object_members(text: Column) -> Column:
    """Decode a JSON object into ``map<string,string>``; null when it is not an object.

    The parser stops after the first value, so the text is read inside an array with a marker
    behind it: anything that follows the object makes the array invalid or longer.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARKER}":""}}]')), f"array<{TEXT_MAP}>")
    return _only_value(parts, lambda last: last[END_MARKER].isNotNull())


def member_ci(members: Column, name: str) -> Column:
    """Member ``name`` of a decoded object, matching the name case-insensitively."""
    wanted = name.lower()
    matched = F.map_filter(members, lambda k, v: F.lower(k) == F.lit(wanted))
    return F.try_element_at(F.map_values(matched), F.lit(1))


def members_ci(members: Column, names: list[str]) -> Column:
    """A struct of the named members of a decoded object, names matched case-insensitively.

    The usual spellings (as given, upper case, lower case) are plain map lookups; only when
    none of them is present does the slower scan over all entries run, so the common path
    stays as cheap as a fixed-schema parse.
    """
    fields = []
    for n in names:
        spellings = list(dict.fromkeys([n, n.upper(), n.lower()]))
        fields.append(F.coalesce(*[members[s] for s in spellings], member_ci(members, n)).alias(n.lower()))
    return F.when(members.isNotNull(), F.struct(*fields))


def integral(text: Column) -> Column:
    """The text as bigint when it is an optionally signed run of digits, else null."""
    return F.when(text.rlike(INTEGRAL_PATTERN), text.try_cast("bigint"))


def is_integral(text: Column) -> Column:
    return integral(text).isNotNull()


def parsed_object(text: Column) -> Column:
    """The text as a VARIANT when the whole of it is one JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    parts = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(text.rlike(r"^\s*\{"), _only_value(parts, lambda last: F.try_variant_get(last, "$", "string") == F.lit(END_MARKER)))


def path_text(v: Column, path: str) -> Column:
    """The value at ``path`` of a VARIANT as text (numbers keep their JSON spelling)."""
    return F.try_variant_get(v, path, "string")
