"""Unicode NFC normalization as an Arrow-batched pandas UDF (Spark has no built-in for it).

This module keeps real (not postponed) annotations so Spark can read the UDF's pandas types.
"""

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)
