"""Small learners written as Spark aggregates and joins.

* A categorical naive Bayes classifier: training is one grouped count of
  (label, feature, value); prediction explodes each row over the candidate
  labels and features and picks the best label with ``max_by``. The model is
  a table bounded by labels x distinct feature values, never collected.
* Robust bounds: per-group quartiles of a measure with ``percentile_approx``
  (a mergeable summary, so a hot group is combined map-side), blended with
  those of coarser groups by the number of values behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "∅"


def _features(df: DataFrame, kept: Column, features: dict[str, Column]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(name).alias("feature"), F.coalesce(c.cast("string"), F.lit(MISSING)).alias("value")) for name, c in features.items()]
    )
    return df.select(kept, F.inline(pairs))


def naive_bayes_fit(train: DataFrame, label: Column, features: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Fit counts: ``(label, feature, value, n)`` and priors ``(label, label_n)``."""
    counts = _features(train, label.alias("_label"), features).groupBy("_label", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    priors = train.groupBy(label.alias("_label")).agg(F.count(F.lit(1)).alias("label_n"))
    return counts, priors


def naive_bayes_predict(
    rows: DataFrame,
    id_col: str,
    features: dict[str, Column],
    model: tuple[DataFrame, DataFrame],
    labels: Sequence[str],
) -> DataFrame:
    """Most likely label per row: ``id, predicted, confidence`` (posterior).

    Laplace smoothing uses each feature's vocabulary size seen in training.
    """
    counts, priors = model
    vocab = counts.groupBy("feature").agg(F.count_distinct("value").alias("vocab"))
    total = priors.agg(F.sum("label_n").alias("_all"))
    feats = _features(rows, F.col(id_col).alias("_id"), features).withColumn("_label", F.explode(F.array(*[F.lit(x) for x in labels])))
    scored = (
        feats.join(counts, ["_label", "feature", "value"], "left")
        .join(priors, "_label", "left")
        .join(vocab, "feature", "left")
        .select(
            "_id",
            "_label",
            F.log((F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("label_n", F.lit(0)) + F.coalesce("vocab", F.lit(0)) + 1)).alias("ll"),
        )
        .groupBy("_id", "_label")
        .agg(F.sum("ll").alias("ll"))
        .join(priors, "_label", "left")
        .join(F.broadcast(total), F.lit(True))
        .select(
            "_id",
            "_label",
            (F.col("ll") + F.log((F.coalesce("label_n", F.lit(0)) + 1) / (F.col("_all") + len(labels)))).alias("score"),
        )
    )
    best = scored.groupBy("_id").agg(
        F.max_by("_label", F.struct("score", F.col("_label"))).alias("predicted"),
        F.max("score").alias("_best"),
        F.collect_list(F.struct("score")).alias("_scores"),
    )
    confidence = F.lit(1.0) / F.aggregate(
        F.col("_scores"), F.lit(0.0), lambda acc, s: acc + F.exp(s["score"] - F.col("_best"))
    )
    return best.select(F.col("_id").alias(id_col), "predicted", confidence.alias("confidence"))


def robust_bounds(
    df: DataFrame,
    measure: Column,
    levels: Sequence[Sequence[str]],
    prior_rows: int = 30,
    k: float = 3.0,
    accuracy: int = 1000,
) -> DataFrame:
    """Attach to each row the quartile fences of ``measure`` in its group.

    ``levels`` lists grouping keys from finest to coarsest (``[]`` is global).
    Each level's quartiles are blended with those of the next coarser one, which
    weigh as much as ``prior_rows`` values, so small groups lean on wider ones
    without a switch. ``group_level`` is the finest level with a usable value. Adds ``group_level, group_rows, q1, median, q3, low, high``.
    """
    m = df.withColumn("_m", measure)
    out = m
    for i, keys in enumerate(levels):
        stats = m.where(F.col("_m").isNotNull()).groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_n{i}"),
            F.percentile_approx("_m", [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"),
        )
        if keys:
            renamed = stats.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_n{i}", f"_q{i}")
            cond = [F.col(k).eqNullSafe(F.col(f"_k{i}_{k}")) for k in keys]
            out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
        else:
            out = out.join(F.broadcast(stats), F.lit(True), "left")
    quartiles, level, rows = F.col(f"_q{len(levels) - 1}"), F.lit(len(levels) - 1), F.col(f"_n{len(levels) - 1}")
    for i in reversed(range(len(levels) - 1)):
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))
        blend = F.zip_with(F.col(f"_q{i}"), quartiles, lambda own, wider: (n * own + prior_rows * wider) / (n + prior_rows))
        quartiles, level, rows = (F.when(n > 0, new).otherwise(old) for new, old in ((blend, quartiles), (F.lit(i), level), (n, rows)))
    out = out.withColumn("_pick", F.struct(level.alias("level"), rows.alias("n"), quartiles.alias("q")))
    q = F.col("_pick.q")
    iqr = q[2] - q[0]
    return out.select(
        *df.columns,
        F.col("_pick.level").alias("group_level"),
        F.col("_pick.n").alias("group_rows"),
        q[0].alias("q1"),
        q[1].alias("median"),
        q[2].alias("q3"),
        (q[0] - F.lit(k) * iqr).alias("low"),
        (q[2] + F.lit(k) * iqr).alias("high"),
    )
