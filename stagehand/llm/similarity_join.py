"""Link documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

The join is exact and treats sets by their size.

* Light sets, up to ``LIGHT`` n-grams: two linked ones lack at most one element
  of each other, so each set is looked up under itself and under every subset
  that lacks one element. From ten elements on two may be missing, and the
  number of subsets jumps from ten to 56, above what the inverted lists cost.
* Heavy sets (and the largest light ones, which can link to them) go through
  inverted lists, rarest n-grams first. Three exact filters come before any
  comparison: most n-grams of a linked document occur elsewhere too; linked
  sets share one of their few rarest n-grams; and what two sets can share at
  most must suffice for their sizes.

Equal sets count once. Groups of near copies are never expanded into pairs:
every set is first compared with the most typical member of its lists, which
joins most of a group in linear time. Only sets still apart from others in
their lists are compared with those, block by block inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagehand.llm.text import combine, find_words, mix, space_separated, text_slices
from stagehand.operators.components import connected_components
from stagehand.session import cut_lineage, new_work_dir

NGRAM = 5
#: Largest size whose linked partners lack at most one element.
LIGHT = 9
#: N-grams of the sets that are compared at once, on each side; bounds a task's memory.
BLOCK = 1 << 20
#: Up to so many texts that can have a partner, their keys are sent to every task.
BROADCAST_ROWS = 1_000_000

_U64 = np.uint64
_SALT = _U64(0x5851F42D4C957F2D)


def linked(shared: Column, a: Column, b: Column) -> Column:
    """Whether two sets of sizes ``a`` and ``b`` with ``shared`` common elements are linked."""
    return 100 * shared >= 80 * (a + b - shared)


def _ngram_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of rows: the sorted distinct n-gram hashes of its texts, and each text's share of them."""
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, space_separated())
        count = np.diff(words.first)
        hashes, of = combine(words.hash, width), words.text_of
        whole = of[: len(hashes)] == of[width - 1 :] if len(hashes) else np.zeros(0, bool)
        hashes, of = hashes[whole], of[: len(whole)][whole]
        short = np.flatnonzero((count > 0) & (count < width))
        if len(short):
            extra = [combine(words.hash[words.first[i] : words.first[i + 1]], int(count[i]))[0] for i in short]
            hashes, of = np.concatenate([hashes, np.array(extra, _U64)]), np.concatenate([of, short])
        order = np.lexsort((hashes, of))
        hashes, of = hashes[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
        hashes, of = hashes[new], of[new]
        yield hashes, np.searchsorted(of, np.arange(len(offsets)))


def _set_keys(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit key per set: the mixed sum of its mixed elements, 0 if it is empty."""
    total = np.concatenate(([_U64(0)], np.cumsum(mix(hashes ^ _SALT), dtype=_U64)))
    keys = mix((total[cuts[1:]] - total[cuts[:-1]]) + np.diff(cuts).astype(_U64))
    return np.where(np.diff(cuts) == 0, _U64(0), keys)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(_U64).view(np.int64))


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), _signed(values))


def _light_keys(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all subsets of the light sets that lack one element."""
    n = np.diff(cuts)
    count = np.where((n >= 5) & (n <= LIGHT), n, 0)
    ends = np.concatenate(([0], np.cumsum(count)))
    of = np.repeat(np.arange(len(n)), count)
    element = np.arange(ends[-1]) - np.repeat(ends[:-1] - cuts[:-1], count)
    mixed = mix(hashes ^ _SALT)
    total = np.concatenate(([_U64(0)], np.cumsum(mixed, dtype=_U64)))
    sums = total[cuts[1:]] - total[cuts[:-1]]
    return mix(sums[of] - mixed[element] + (n[of] - 1).astype(_U64)), ends


def _describe(docs: DataFrame, keep: list[str], width: int) -> DataFrame:
    """``row`` (the columns ``keep``), ``text_key``, the set's size ``n`` and key ``set``, and the ``light`` keys of small sets."""
    rows = docs.select(F.struct(*keep).alias("row"), F.xxhash64("text").alias("text_key"), "text")
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("text_key long, n int, set long, light array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, cuts in _ngram_sets(batch.column(2), width):
                n = np.diff(cuts)
                told = [pa.array(n.astype(np.int32)), _signed(_set_keys(hashes, cuts)), _lists(*_light_keys(hashes, cuts))]
                columns = [*(c.slice(at, len(n)) for c in batch.columns[:2]), *told]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                at += len(n)

    return rows.mapInArrow(run, schema)


def _light_links(sets: DataFrame) -> DataFrame:
    """Links between light sets through common subsets.

    A set of k + 1 elements is linked to its subset of k from k = 4 on. Two sets
    that share all but one element are linked from 9 elements on; they meet at
    the key of what they share, whether or not that is a document's set itself.
    """
    light = sets.where(F.col("n") <= LIGHT)
    subsets = light.select("set", "n", F.explode("light").alias("key")).distinct()
    own = light.select(F.col("set").alias("key"), F.lit(True).alias("is_set")).distinct()
    return subsets.join(own, "key", "left").where("is_set or n = 9").select(F.col("set").alias("a"), F.col("key").alias("b"))


def _shared_low_ngrams(docs: DataFrame, width: int) -> DataFrame:
    """``set, shared``: how many of the smallest hashes of each heavy set occur in other sets, in parts to add up.

    Of each set only the smallest 30 % of its hashes are looked at. A partner
    lacks at most a fifth of a set, so at least 8 % of the set's n-grams (the
    tenth that is left, in a partner a fifth smaller) are among those of both.
    """

    def low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(n-gram, set), each n-gram once per slice; what a slice shows to be shared is counted at once."""
        names = ["ngram", "set", "shared"]
        for batch in batches:
            for hashes, cuts in _ngram_sets(batch.column(0), width):
                n = np.diff(cuts)
                size = np.where(n > LIGHT - 2, n * 3 // 10 + 1, 0)
                ends = np.concatenate(([0], np.cumsum(size)))
                grams = hashes[np.arange(ends[-1]) - np.repeat(ends[:-1] - cuts[:-1], size)]
                sets = np.repeat(_set_keys(hashes, cuts), size)
                order = np.argsort(grams)
                grams, sets = grams[order], sets[order]
                first = np.ones(len(grams), bool)
                first[1:] = grams[1:] != grams[:-1]
                alone = first & np.append(first[1:], True)[: len(first)]
                found, times = np.unique(sets[~alone], return_counts=True)
                one = pa.array(np.ones(first.sum(), np.int32))
                yield pa.RecordBatch.from_arrays([_signed(grams[first]), _signed(np.where(alone, sets, _U64(0))[first]), one], names=names)
                counted = [pa.nulls(len(found), pa.int64()), _signed(found), pa.array(times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(counted, names=names)

    def shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The set of each entry whose n-gram another entry has too."""
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        grams, sets = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(grams)
        grams, sets = grams[order], sets[order]
        same = grams[1:] == grams[:-1]
        found = sets[(np.append(same, False) | np.append(False, same)) & (sets != 0)]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.ones(len(found), np.int32))], names=["set", "shared"])

    listed = docs.select("text").mapInArrow(low, "ngram long, set long, shared int")
    known = listed.where("ngram is null").select("set", "shared")
    others = listed.where("ngram is not null").select("ngram", "set").repartition("ngram")
    return known.unionByName(others.mapInArrow(shared_entries, "set long, shared int"))


def _candidates(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """``set``, ``n`` and ``ngrams`` of the heavy sets that can have a partner."""
    shared = _shared_low_ngrams(docs, width).groupBy("set").agg(F.sum("shared").alias("shared"))
    # One text stands for all documents with its set.
    texts = sets.where(F.col("n") > LIGHT - 2).groupBy("set").agg(F.first("n").alias("n"), F.min("text_key").alias("text_key"))
    wanted = cut_lineage(texts.join(shared, "set").where("100 * shared >= 8 * n + 10").select("text_key").distinct())
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, cuts in _ngram_sets(batch.column(0), width):
                keys, first = np.unique(_set_keys(hashes, cuts), return_index=True)
                n = np.diff(cuts)[first]
                ends = np.concatenate(([0], np.cumsum(n)))
                grams = hashes[np.arange(ends[-1]) - np.repeat(ends[:-1] - cuts[first], n)]
                columns = [_signed(keys), pa.array(n.astype(np.int32)), _lists(grams, ends)]
                yield pa.RecordBatch.from_arrays(columns, names=["set", "n", "ngrams"])

    chosen = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key", "left_semi").select("text")
    found = chosen.mapInArrow(run, "set long, n int, ngrams array<long>")
    return found.groupBy("set").agg(F.first("n").alias("n"), F.first("ngrams").alias("ngrams"))


def _inverted_lists(candidates: DataFrame) -> DataFrame:
    """The entries of the inverted lists that can lead to a partner: ``ngram, set, n, known``.

    ``known`` is how many of a set's n-grams occur in other candidates. A linked
    pair shares one of the ``n / 5 + 1`` rarest n-grams of each; those that
    occur nowhere else come first and need no list.
    """
    entries = candidates.select("set", "n", F.explode("ngrams").alias("ngram"))
    counts = entries.groupBy("ngram").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rarest = F.sort_array(F.collect_list(F.struct("times", "ngram")))
    ordered = entries.join(counts, "ngram").groupBy("set", "n").agg(rarest.alias("rarest"))
    known = F.size("rarest")
    first = F.slice("rarest", F.lit(1), F.floor(F.col("n") / 5).cast("int") + 1 - F.col("n") + known)
    return (
        ordered.where(100 * known >= 80 * F.col("n"))
        .select("set", "n", known.alias("known"), F.explode(first).alias("entry"))
        .select("entry.ngram", "set", "n", "known")
    )


def _can_link(known: Column, n: Column, other_known: Column, other_n: Column) -> Column:
    """Whether two sets can share enough: at most what of the smaller one occurs elsewhere."""
    return 9 * F.least(known, other_known) >= 4 * (n + other_n)


def _star_links(lists: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of each set to the most typical set in its lists, and the lists' unconfirmed stars.

    Typical is a set most of whose n-grams occur elsewhere: the original in a
    group of edited copies.
    """
    hub = [F.col(c).alias(name) for c, name in (("set", "hub"), ("n", "hub_n"), ("known", "hub_known"))]
    centres = lists.groupBy("ngram").agg(
        F.max(F.struct((F.col("known") / F.col("n")).alias("typical"), *hub)).alias("c"),
        F.min("n").alias("least"),
        F.max(9 * F.col("known") - 4 * F.col("n")).alias("most"),
    )
    # Whoever could link to a set leaves room for its size, and the other way round.
    partner = (F.col("most") >= 4 * F.col("n")) & (9 * F.col("known") - 4 * F.col("n") >= 4 * F.greatest("least", 0.8 * F.col("n")))
    stars = cut_lineage(lists.join(centres, "ngram").where(partner).select("set", "n", "known", "c.*").where("set <> hub").distinct())
    best = (
        stars.where(_can_link(F.col("known"), F.col("n"), F.col("hub_known"), F.col("hub_n")))
        .groupBy("set")
        .agg(F.max(F.struct("typical", "hub")).alias("c"))
        .select("set", "c.hub")
    )
    hubs = candidates.select(F.col("set").alias("hub"), F.col("n").alias("hub_n"), F.col("ngrams").alias("hub_ngrams"))
    pairs = best.join(candidates, "set").join(hubs, "hub")
    shared = F.size(F.array_intersect("ngrams", "hub_ngrams"))
    links = pairs.where(linked(shared, F.col("n"), F.col("hub_n"))).select(F.col("set").alias("a"), F.col("hub").alias("b"))
    return cut_lineage(links), stars.select(F.col("set").alias("a"), F.col("hub").alias("b"))


def _compare(queries: pa.Table, block: pa.Table) -> pa.Table:
    """Links between the sets of ``queries`` and those of ``block``."""
    a, b = [], []
    if queries.num_rows and block.num_rows:
        keys, sizes = block["set"].to_numpy(), block["n"].to_numpy()
        lists = block["ngrams"].combine_chunks()
        grams, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(keys)), sizes)
        order = np.argsort(grams, kind="stable")
        grams, of = grams[order], of[order]
        for key, n, own in zip(queries["set"].to_pylist(), queries["n"].to_pylist(), queries["ngrams"].combine_chunks(), strict=True):
            own = own.values.to_numpy()
            low, high = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
            size = high - low
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)
            shared = np.bincount(of[at], minlength=len(keys))
            found = keys[(100 * shared >= 80 * (n + sizes - shared)) & (keys != key)]
            a.append(np.full(len(found), key))
            b.append(found)
    ends = [np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (a, b)]
    return pa.table({"a": ends[0], "b": ends[1]})


def _remaining_links(stars: DataFrame, links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links between sets that meet in a list but that the star links left apart.

    Sets that meet in a list and could link belong to one neighbourhood, a
    component of the unconfirmed stars. In each, the sets outside the largest
    linked group are compared with all members. Both sides are cut into blocks
    of about ``BLOCK`` n-grams, so no task holds a whole neighbourhood.
    """
    near = connected_components(stars).select(F.col("node").alias("set"), F.col("component").alias("area"))
    joined = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("linked_to"))
    sized = near.join(candidates.select("set", "n"), "set").join(joined, "set", "left")
    placed = cut_lineage(sized.select("set", "area", "n", F.coalesce("linked_to", "set").alias("part")))
    parts = placed.groupBy("area", "part").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("ngrams"))
    blocks = lambda ngrams: F.ceil(ngrams / BLOCK).cast("int")
    areas = (
        parts.groupBy("area")
        .agg(F.sum("ngrams").alias("ngrams"), F.count(F.lit(1)).alias("parts"), F.max(F.struct("members", "part", "ngrams")).alias("main"))
        .where("parts > 1")
        .select("area", blocks(F.col("ngrams")).alias("rows"), blocks(F.col("ngrams") - F.col("main.ngrams")).alias("columns"), F.col("main.part").alias("main"))
    )
    open_ = placed.drop("n").join(areas, "area").join(candidates, "set")
    own = lambda count: F.pmod(F.xxhash64("set"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    compared = ["area", "row", "column"]
    members = open_.select("area", own("rows").alias("row"), every("columns").alias("column"), "set", "n", "ngrams").toDF(*compared, "set", "n", "ngrams")
    queries = open_.where("part <> main").select("area", every("rows").alias("row"), own("columns").alias("column"), "set", "n", "ngrams")
    return queries.groupBy(*compared).cogroup(members.groupBy(*compared)).applyInArrow(_compare, "a long, b long")


def link_documents(docs: DataFrame, keep: list[str], width: int = NGRAM) -> DataFrame:
    """Groups of documents connected through links, one row per document.

    ``docs`` has ``doc_id`` and ``text``. A document's set holds its distinct
    runs of ``width`` words (lower-cased, separated by white space), or all its
    words as one run if it has fewer. Returns ``row`` (a struct of the columns
    ``keep``, so that no name can clash), ``n``, the set's size, ``set``, its
    key, and ``component``, the smallest document id that links lead to.

    NULL, empty and blank texts have an empty set and are linked with nothing:
    their component is their own id. NULL ids are ignored when the smallest is
    sought; repeated rows have equal sets and so one component.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "similarity-join")
    _describe(docs, list(dict.fromkeys([*keep, "doc_id"])), width).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _candidates(docs, sets, width).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    links, stars = _star_links(cut_lineage(_inverted_lists(candidates)), candidates)
    links = links.unionByName(_remaining_links(stars, links, candidates)).unionByName(_light_links(sets))
    groups = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    first = sets.where("n > 0").groupBy("set").agg(F.min("row.doc_id").alias("first")).join(groups, "set", "left")
    least = first.where("group is not null").groupBy("group").agg(F.min("first").alias("least"))
    found = first.join(least, "group", "left").select("set", F.coalesce("least", "first").alias("component"))
    component = F.when(F.col("n") == 0, F.col("row.doc_id")).otherwise(F.col("component"))
    row = F.struct(*(F.col("row")[c].alias(c) for c in keep))
    return sets.join(found, "set", "left").select(row.alias("row"), "n", "set", component.alias("component"))


def one_of_each_group(docs: DataFrame, width: int = NGRAM) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Documents without words all stay. Of repeated rows of the chosen document
    one stays. A row without an id goes if its group has one with an id; a group
    without any keeps one row of each distinct text. Rows that share an id but
    not their text are judged each by its own text.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = link_documents(keyed, ["doc_id", "text_key"], width)
    copies = joined.where("n > 0 and component is not null and not row.doc_id <=> component")
    gone = copies.select(F.col("row.doc_id").alias("gone_id"), F.col("row.text_key").alias("gone_key")).distinct()
    blank = F.coalesce(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit("")) == ""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("key"), blank.alias("blank"))
    rest = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left_anti")
    order = Window.partitionBy("row.doc_id", "key").orderBy(F.lit(0))
    return rest.withColumn("place", F.row_number().over(order)).where("blank or place = 1").select("row.*")
