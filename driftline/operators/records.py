"""A custom step run on each record, with failures kept in an error column.

For logic that Spark functions cannot express, a plain Python function of one record (a
dict) is applied inside ``mapInPandas``: records travel in Arrow batches and the work is
partitioned like any other stage. A record whose function raises keeps its input columns,
gets null outputs and the error text, so failures can be routed to a dead-letter output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def map_records(df: DataFrame, fn: Callable[[dict], dict], outputs: StructType, error_col: str = "error") -> DataFrame:
    """Apply ``fn`` to each record; output columns are the input columns plus ``outputs``
    plus ``error_col`` (null when ``fn`` succeeded)."""
    schema = StructType(list(df.schema.fields) + list(outputs.fields) + [StructField(error_col, StringType())])
    in_cols = df.columns
    out_cols = [f.name for f in outputs.fields]

    def run(batches):
        import pandas as pd

        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                row = {c: rec[c] for c in in_cols}
                try:
                    result = fn(dict(rec)) or {}
                    row.update({c: result.get(c) for c in out_cols})
                    row[error_col] = None
                except Exception as e:  # the failure becomes data for the error output
                    row.update({c: None for c in out_cols})
                    row[error_col] = f"{type(e).__name__}: {e}"
                rows.append(row)
            yield pd.DataFrame(rows, columns=[*in_cols, *out_cols, error_col])

    return df.mapInPandas(run, schema)
