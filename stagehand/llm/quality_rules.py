"""Rules that tell junk from text, with limits learned from the corpus itself.

A document is measured by its words, symbols and repetitions. Two base rules
are fixed: too few words, or too much of the text in word runs that occur
again. All other limits adapt: mergeable quantile sketches per language and
source give each measure's usual range there, and a document fails when it lies
far outside. Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.session import new_work_dir

#: Words are runs of anything but blanks and the characters from tab to carriage return.
_SPACE = r"[\x20\x09-\x0D]+"
_SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
_SYMBOL = r"[#*$%&|<>]"
RUN = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Measures with an adaptive upper limit, each with the distance from the median that is always allowed.
LIMITED = {"symbol_share": 0.05, "repeated_share": 0.2, "duplicate_line_share": 0.25, "word_length": 4.0}
#: Interquartile ranges above the median at which a measure becomes suspect.
SPREADS = 6.0
#: Documents' worth of weight that a language's limits have in those of its sources.
PRIOR_DOCUMENTS = 200
#: Up to so many (language, source) groups, their limits are sent to every task.
BROADCAST_GROUPS = 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of ``RUN`` words that occur twice or more in the text."""
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (RUN - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN))),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(RUN), F.coalesce(F.get(starts, i + 1) - p, F.lit(RUN))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def twice(placed: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(placed, i)["run"] == run["run"], F.lit(False))
        return F.array_sort(F.transform(F.filter(placed, lambda run, i: same(run, i - 1) | same(run, i + 1)), lambda run: run["at"]))

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(placed, twice), covered))

    return let(runs, count)


def measures(text: Column) -> list[Column]:
    """Counts of a text: words and their characters and repetitions, symbols, lines and repeated lines."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE_CHARACTERS)) != "")
    return [
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
    ]


def shares(words: Column, lines: Column, n_symbols: Column) -> dict[str, Column]:
    """The limited measures of a document; NULL where it has no words."""
    part = lambda a, b: F.try_divide(a.cast("double"), b)
    return {
        "symbol_share": part(n_symbols, words["word_chars"]),
        "repeated_share": part(words["n_repeat_words"], words["n_words"]),
        "duplicate_line_share": part(lines["n_dup_lines"], lines["n_lines"]),
        "word_length": part(words["word_chars"], words["n_words"]),
    }


def base_failed(words: Column) -> Column:
    """Fewer than ``LEAST_WORDS`` words, or over ``MOST_REPEATED_PERCENT`` of them in repeated runs."""
    return (words["n_words"] < LEAST_WORDS) | (100 * words["n_repeat_words"] > MOST_REPEATED_PERCENT * words["n_words"])


def learn_limits(measured: DataFrame) -> DataFrame:
    """Upper limits per ``lang`` and ``source`` of the measures in ``LIMITED``.

    A source's quantiles are blended with its language's by the number of
    documents behind them, so small sources need no rule of their own.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in LIMITED)
    )
    whole = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(m) for m in LIMITED))

    def limit(sketch: Column, allowed: float) -> Column:
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return middle + F.greatest(F.lit(allowed), SPREADS * (high - low))

    own = sketches.select("lang", "source", "n", *(limit(F.col(m), x).alias(m) for m, x in LIMITED.items()))
    shared = whole.select(F.col("lang").alias("of_lang"), *(limit(F.col(m), x).alias(f"of_{m}") for m, x in LIMITED.items()))
    blend = lambda m: (F.col("n") * F.coalesce(m, f"of_{m}") + PRIOR_DOCUMENTS * F.col(f"of_{m}")) / (F.col("n") + PRIOR_DOCUMENTS)
    return own.join(shared, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *(blend(m).alias(m) for m in LIMITED))


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Measure every document and decide which to keep.

    ``docs`` has ``text``, ``lang`` and ``source``. Returns ``row`` (a struct of
    the columns ``keep``, so that no name can clash), the counts ``words``,
    ``lines`` and ``n_symbols``, ``base_failed`` and ``kept``. A NULL text has
    no words and fails; NULL languages and sources form groups of their own;
    repeated rows are judged alike. The measured rows are written once to the
    shared work folder, for the sketches and for the decision.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "quality-rules")
    docs.select(F.struct(*keep).alias("row"), "lang", "source", *measures(F.col("text"))).select(
        "*", *(c.alias(m) for m, c in shares(F.col("words"), F.col("lines"), F.col("n_symbols")).items())
    ).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    learn_limits(measured).write.parquet(f"{folder}/limits")
    limits = spark.read.parquet(f"{folder}/limits").select(
        F.col("lang").alias("at_lang"), F.col("source").alias("at_source"), *(F.col(m).alias(f"most_{m}") for m in LIMITED)
    )
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    here = F.col("lang").eqNullSafe(F.col("at_lang")) & F.col("source").eqNullSafe(F.col("at_source"))
    usual = F.lit(True)
    for m in LIMITED:
        usual = usual & F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    failed = base_failed(F.col("words"))
    return measured.join(limits, here, "left").select("row", "words", "lines", "n_symbols", failed.alias("base_failed"), (~failed & usual).alias("kept"))


def without_junk(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judge(docs, docs.columns).where("kept").select("row.*")
