"""Feed date reading, date-format classes and text hygiene predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stagehand.functions import text as X


def test_text_predicates(spark):
    values = ["", " ", "\t\n", " a", "a ", "a", " null ", "NULL", "Ünï", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    c = F.col("s")
    rows = df.select(
        X.is_empty(c).alias("e"), X.is_blank_text(c).alias("b"), X.is_padded(c).alias("p"),
        X.is_null_text(c).alias("n"), X.is_non_ascii(c).alias("a"),
    ).collect()
    flags = [tuple(bool(x) for x in r) for r in rows]
    assert flags == [
        (True, False, False, False, False), (False, True, False, False, False), (False, True, False, False, False),
        (False, False, True, False, False), (False, False, True, False, False), (False, False, False, False, False),
        (False, False, True, True, False), (False, False, False, True, False), (False, False, False, False, True),
        (False, False, False, False, False),
    ]


def test_match_key_normalises_unicode_space_and_case(spark):
    df = spark.createDataFrame([("  Café Ltd\t",), ("CAFÉ LTD",), ("   ",), (None,)], "s string")
    keys = [r.k for r in df.select(X.match_key(F.col("s")).alias("k")).collect()]
    assert keys[0] == keys[1] == "café ltd" and keys[2] is None and keys[3] is None
