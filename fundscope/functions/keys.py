"""Normalised keys for names and places.

Subject names vary in case, spacing, tabs and Unicode form (composed or
decomposed accents).  The name key folds exactly those differences:
Unicode NFC, every whitespace run as one space, trimmed, upper-cased.
Spark SQL has no Unicode normaliser, so NFC runs in an Arrow-batched pandas
UDF; the rest stays in JVM expressions.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from fundscope.functions.portable import ship_by_value

ship_by_value(__name__)


def _nfc_value(value):
    if value is None or value.isascii():
        return value
    return unicodedata.normalize("NFC", value)


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(_nfc_value, na_action="ignore")


# Marked non-deterministic only so that the optimizer never copies the call into a
# pushed-down filter: the key is computed once per row, then filtered and grouped.
nfc = _nfc.asNondeterministic()
nfc.__doc__ = "Unicode NFC form of each string; NULL stays NULL."


def _plain_value(value):
    return "".join(c for c in unicodedata.normalize("NFD", value) if not unicodedata.combining(c))


@pandas_udf(StringType())
def _plain(values: pd.Series) -> pd.Series:
    return values.map(_plain_value, na_action="ignore")


def name_words(key) -> Column:
    """The distinct words of a name key in order, without accents and marks.

    Dots and apostrophes join ('S.P.A.' is SPA), as do single letters in a row ('S. P. A.');
    other marks part words.
    """
    joined = F.regexp_replace(_plain(key), r"[.'’`]", "")
    apart = F.regexp_replace(joined, r"[^\p{L}\p{N}]+", " ")
    whole = F.regexp_replace(apart, r"(?<=\b\p{L}) (?=\p{L}\b)", "")
    return F.array_sort(F.array_distinct(F.filter(F.split(whole, " "), lambda w: w != "")))


def name_key(col) -> Column:
    """NFC, whitespace runs as one space, trimmed, upper-cased ('' stays '')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(F.regexp_replace(nfc(c), r"\s+", " ")))


def place_key(col) -> Column:
    """Region match key: trimmed of spaces, case ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
