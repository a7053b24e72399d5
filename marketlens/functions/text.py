"""Text clean-up: city spelling and comment words."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words are maximal runs of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _fold_city(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    folded = " ".join(stripped.lower().split())
    return folded or None


@F.pandas_udf(T.StringType())
def normalize_city(cities: pd.Series) -> pd.Series:
    """Accents removed (compatibility decomposition, combining marks dropped), lower
    case, outer white space trimmed and inner runs made one space; empty gives NULL."""
    return cities.map(_fold_city, na_action="ignore").astype(object).where(cities.notna(), None)


def words(text: str | Column) -> Column:
    """Lower-cased words of ``text`` as an array; NULL text gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)
