"""Folding of intent keys for near-miss detection.

Spark has no Unicode normalisation function, so the fold runs as a vectorised pandas UDF. Callers
apply it to distinct keys after aggregation (the key vocabulary), never per score entry. The UDF
body is built inside a factory so it is shipped to executors by value and needs only the
standard library and pandas there.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(value: str | None) -> str | None:
    """NFC form, surrounding white space removed, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def _fold_udf():
    import unicodedata as ud

    def fold(keys: pd.Series) -> pd.Series:
        return keys.map(lambda v: None if v is None else ud.normalize("NFC", v).strip().lower())

    return F.pandas_udf(fold, "string")


def fold_keys(keys: str | Column) -> Column:
    """Column of folded keys (see :func:`fold_key`)."""
    return _fold_udf()(F.col(keys) if isinstance(keys, str) else keys)
