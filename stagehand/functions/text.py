"""Text normalisation and hygiene predicates.

White space means U+0009 to U+000D and U+0020 throughout.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from stagehand.session import ship_package

WHITESPACE = "\t\n\x0b\x0c\r "


@pandas_udf(T.StringType())
def _nfc_trim_lower(s: pd.Series) -> pd.Series:
    def norm(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip(WHITESPACE).lower()

    return s.map(norm)


def match_key(c: Column) -> Column:
    """Name-matching key: NFC, trimmed of white space, lower case; NULL if empty.

    Spark has no Unicode normalisation built in, so NFC runs in a small
    vectorised pandas UDF; everything around it stays JVM-side.
    """
    ship_package(SparkSession.getActiveSession())
    key = _nfc_trim_lower(c)
    return F.when(key != "", key)


def trim_ws(c: Column) -> Column:
    """Remove white space from both ends (no regular expression)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _is_ws_char(c: Column) -> Column:
    return c.isin(*WHITESPACE)


def is_empty(c: Column) -> Column:
    return c == ""


def is_blank_text(c: Column) -> Column:
    return (c != "") & (trim_ws(c) == "")


def is_padded(c: Column) -> Column:
    """Starts or ends with white space but is not all white space. Only the
    first and last characters are inspected, so long texts cost nothing extra."""
    edge = _is_ws_char(F.substring(c, 1, 1)) | _is_ws_char(F.substring(c, -1, 1))
    return (c != "") & edge & (trim_ws(c) != "")


def is_null_text(c: Column) -> Column:
    return F.lower(trim_ws(c)) == "null"


def is_non_ascii(c: Column) -> Column:
    """Holds a code point above U+007F: its UTF-8 form is longer than its
    character count."""
    return F.octet_length(c) != F.char_length(c)
