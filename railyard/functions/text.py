"""Text normalisation for identifier matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normalized_id(ids: pd.Series) -> pd.Series:
    """NFKC-normalise, trim Unicode white space at both ends, upper-case; null stays null.

    Spark SQL has no Unicode normalisation; apply this to distinct ids only.
    """
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())
