"""Rows of a table of documents whose other columns may have any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns inside ``rest``, where their names clash with no column that an operator adds."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[_quoted(c) for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """The ``columns`` of packed rows in their order, then those ``added``. One that is both is replaced in its place."""
    names = {c.lower(): c for c in added}
    kept = [added[names[c.lower()]].alias(c) if c.lower() in names else F.col(c) if c in ("doc_id", "text") else F.col(f"rest.{_quoted(c)}") for c in columns]
    known = {c.lower() for c in columns}
    return rows.select(*kept, *[v.alias(c) for c, v in added.items() if c.lower() not in known])


def version(text: Column) -> Column:
    """Tells apart different texts under one doc_id, such as a document that was delivered again after a change."""
    return F.hash(F.coalesce(text, F.lit("")))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
