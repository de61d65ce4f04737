"""Text cleaning for registry attributes (city, district, state, country, time zone).

Cleaning folds accents by compatibility decomposition (NFKD) and drops combining marks,
collapses every whitespace run (the information separators U+001C-U+001F included) to
one space and trims. Case is kept; a blank value becomes ''; NULL stays NULL.

Spark has no built-in accent folding, so this is an Arrow-batched pandas UDF. It is meant
for dimension-sized inputs (registries, manifests) that are cleaned before any explode,
never for per-fact rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_value(value: str | None) -> str | None:
    """Fold accents, collapse whitespace runs and trim one value."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    folded = "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _clean_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or v is pd.NA else clean_value(v))


def clean_text(col: Column | str) -> Column:
    """Cleaned text column; see the module docstring for the rule."""
    return _clean_text_udf(F.col(col) if isinstance(col, str) else col)
