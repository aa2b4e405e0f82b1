"""Finding many terms in texts in one pass, with an automaton that follows all of them at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import category

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.session import ship_package

#: Characters of the terms in one automaton, which a task holds in about fifty times as many bytes. More terms take more passes.
AUTOMATON_CHARACTERS = 2_000_000


@lru_cache(maxsize=1 << 16)
def _in_word(c: str) -> bool:
    return c == "_" or category(c) in {"Lu", "Ll", "Lt", "Lm", "Lo", "Nd"}


def whole_terms(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """The labels of all terms in ``text`` that have no letter, digit or underscore on either side."""
    found = set()
    for last, (length, labels) in automaton.iter(text):
        first = last - length + 1
        if not (first and _in_word(text[first - 1])) and not (last + 1 < len(text) and _in_word(text[last + 1])):
            found.update(labels)
    return found


def _finder(terms: dict[str, list[str]]) -> Callable[[Column], Column]:
    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term, labels in terms.items():
            automaton.add_word(term, (len(term), labels))
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([[] if t is None else sorted(whole_terms(automaton, t)) for t in texts], dtype=object)

    return find


def term_finder(terms: DataFrame, characters: int = AUTOMATON_CHARACTERS) -> Callable[[Column], Column]:
    """A function from a text column to the distinct labels of the ``terms`` (term, label) that the text mentions as whole words.

    Terms and texts are compared as they are, so fold their case alike first; empty terms are left out.
    Automata of a bounded size are sent to the tasks, as many as all terms need.
    """
    ship_package(terms.sparkSession)
    terms = terms.where(F.length("term") > 0)
    total = terms.agg(F.sum(F.length("term"))).first()[0] or 0
    blocks = -(-total // characters)
    finders = []
    for i in range(blocks):
        block: dict[str, list[str]] = {}
        for term, label in terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == i).select("term", "label").collect():
            block.setdefault(term, []).append(label)
        if block:
            finders.append(_finder(block))
    if not finders:
        return lambda text: F.array().cast("array<string>")
    return lambda text: F.array_distinct(F.concat(*[f(text) for f in finders]))
