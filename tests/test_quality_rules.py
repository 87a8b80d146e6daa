"""Rule evaluation: exact limits, case-sensitive allowed values, empty
datasets, and refusal of unknown datasets, columns or dimensions."""

from __future__ import annotations

import pytest

from stagehand.operators import quality as Q


def _rows(spark, nulls, total=100):
    return spark.createDataFrame([(None if i < nulls else float(i),) for i in range(total)], "amount double")


def test_completeness_exactly_at_limit_passes_and_one_more_fails(spark):
    rule = [Q.completeness("d", "amount", 7)]
    at = Q.evaluate_rules(rule, {"d": _rows(spark, 7)}).collect()[0]
    over = Q.evaluate_rules(rule, {"d": _rows(spark, 8)}).collect()[0]
    assert (at.violations, at.passed, at.violation_pct) == (7, True, 7.0)
    assert (over.violations, over.passed) == (8, False)


def test_fractional_limit_uses_exact_decimal(spark):
    rule = [Q.completeness("d", "amount", "0.50")]
    row = Q.evaluate_rules(rule, {"d": _rows(spark, 1, 200)}).collect()[0]
    assert row.passed is True


def test_allowed_values_are_case_sensitive_and_ignore_null(spark):
    df = spark.createDataFrame([("Seed",), ("seed",), (None,), ("Series A ",)], "t string")
    row = Q.evaluate_rules([Q.allowed_values("d", "t", ["Seed", "Series A"])], {"d": df}).collect()[0]
    assert (row.violations, row.passed, row.limit_pct) == (2, False, 0.0)


def test_empty_dataset_passes_with_null_percentage(spark):
    empty = spark.createDataFrame([], "t string, amount double")
    rows = Q.evaluate_rules(
        [Q.completeness("d", "amount", 1), Q.allowed_values("d", "t", ["x"])], {"d": empty}
    ).collect()
    assert [(r.total_rows, r.violations, r.violation_pct, r.passed) for r in rows] == [(0, 0, None, True)] * 2


@pytest.mark.parametrize(
    "rule",
    [
        Q.Rule(1, "nope", "completeness", "amount", 5),
        Q.Rule(2, "d", "completeness", "missing_column", 5),
        Q.Rule(3, "d", "uniqueness", "amount", 5),
    ],
)
def test_unknown_names_are_rejected_before_evaluation(spark, rule):
    with pytest.raises(ValueError):
        Q.evaluate_rules([rule], {"d": _rows(spark, 0, 3)})


def test_violating_rows_match_rule_counts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "c")], "id long, t string")
    rule = Q.allowed_values("d", "t", ["a"], rule_id=9)
    bad = Q.violating_rows([rule], {"d": df}).collect()
    assert sorted((r.rule_id, r.record_key, r.value) for r in bad) == [(9, "2", "B"), (9, "4", "c")]
    clean, quarantined = Q.split_clean(df, [rule])
    assert clean.count() == 2 and quarantined.count() == 2
