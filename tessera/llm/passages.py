"""Passages that repeat across documents, word for word or slightly changed.

Paragraphs are banded by MinHash, colliding ones are compared by exact Jaccard similarity, and
connected ones form a class. Passages pasted into unlike paragraphs are found by windows of equal
words, to the word; a few changed words between such windows do not end a passage. The first
document that holds a class or window keeps it; elsewhere, passages that are long enough are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import Texts, Words, groups as text_groups, mix
from tessera.llm.groups import similar_groups
from tessera.session import forget, land

SHINGLE, THRESHOLD = 5, 0.8
# 10 bands of 3: a pair at the threshold shares one with probability 0.999, equal ones always.
BANDS, ROWS = 10, 3
PIECES = "number long, first long, start long, length long, n_words long, content long, bands array<long>"
# Windows are first told apart by the smallest hash among their runs of this many words.
SPOT = 8
# Bits that remember which of those hashes several documents have. Too few only cost time.
SPOT_BITS = 1 << 26
# Words that may differ between two equal runs of at least half a shortest passage (15 words)
# each: four fifths of the whole are then still equal.
GAP = 7


def pieces(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Fields of each paragraph (a line) with at least a shingle of words, and all their shingles.

    Returned are (text, number in it, number of its first word, start, end, words, content
    hash), with starts and ends in bytes, the shingles, and the place of each paragraph's first one.
    """
    words = texts.words()
    if not len(words):
        return [np.empty(0, np.int64)] * 7, np.empty(0, np.uint64), np.empty(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(texts.data == 10)])[words.starts]
    last = np.ones(len(words), bool)
    last[:-1] = (lines[1:] != lines[:-1]) | (words.rows[1:] != words.rows[:-1])
    ends = np.flatnonzero(last)
    starts = np.concatenate([[0], ends[:-1] + 1])
    long_enough = ends - starts + 1 >= SHINGLE
    starts, ends = starts[long_enough], ends[long_enough]
    rows = words.rows[starts]
    number = np.arange(len(rows)) - np.searchsorted(rows, rows)
    shingles = np.zeros(len(words), np.uint64)
    keys, firsts = words.shingles(SHINGLE)
    shingles[firsts] = keys
    sizes = ends - starts + 2 - SHINGLE
    places = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])
    low, high = words.starts[starts], words.ends[ends]
    return [rows, number, starts - np.searchsorted(words.rows, rows), low, high, ends - starts + 1, texts.hashes(low, high)], shingles[inside], places[:-1]


def index_pieces(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row (doc and the fields of PIECES) per paragraph; starts and lengths in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch, text):
                texts = Texts.of(part.column(text))
                chars = np.concatenate([[0], np.cumsum(texts.characters())])
                (rows, number, first, low, high, n_words, content), shingles, places = pieces(texts)
                if not len(rows):
                    continue
                signs = [np.minimum.reduceat(mix(shingles + np.uint64(i + 1)), places) for i in range(BANDS * ROWS)]
                bands = np.stack([sum(mix(s + np.uint64(i)) for i, s in enumerate(signs[b * ROWS:(b + 1) * ROWS])) for b in range(BANDS)], axis=1)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * len(rows) + 1, BANDS, dtype=np.int32)), pa.array(bands.astype(np.int64).ravel()))
                fields = [number, first, chars[low] - chars[texts.offsets[rows]], chars[high] - chars[low], n_words, content.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(rows)), *map(pa.array, fields), bands],
                                                 names=["doc", "number", "first", "start", "length", "n_words", "content", "bands"])

    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), *T.StructType.fromDDL(PIECES)])
    return docs.select(key, text).mapInArrow(run, schema)


def _piece_sets(docs: DataFrame, text: str) -> DataFrame:
    """(item, members) for the pieces of each row whose content hash is in `wanted`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch, text):
                texts = Texts.of(part.column(text))
                wanted = {(i, c) for i, row in enumerate(part.column("wanted").to_pylist()) for c in row}
                (rows, *_, content), shingles, places = pieces(texts)
                ends = np.append(places[1:], len(shingles))
                found = {c: np.unique((shingles[a:b] >> np.uint64(32)).astype("<u4")).tobytes()
                         for r, c, a, b in zip(rows.tolist(), content.astype(np.int64).tolist(), places, ends) if (r, c) in wanted}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["item", "members"])

    return docs.select(text, "wanted").mapInArrow(run, "item long, members binary")


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and spot of each `size` words in a row.

    The spot is the smallest hash among the short runs in the window: equal windows have equal
    spots, and neighbours mostly share theirs.
    """
    keys, firsts = words.shingles(size)
    if not len(firsts):
        return keys, firsts, keys
    short = min(SPOT, size)
    found, places = words.shingles(short)
    least, width = np.zeros(len(words) - short + 1, np.uint64), 1
    least[places] = found
    while width < size - short + 1:
        step = min(width, size - short + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return keys, firsts, least[firsts]


def equal_windows(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(doc, first, last, start, end, keeper) for the windows of `size` words that documents share.

    Overlapping windows with one spot and one keeper are a single row. `first` and `last` number
    its words, start and end are in code points, and the keeper is the smallest document with
    those windows. Nothing is listed per pair of documents.
    """
    kind = docs.schema[key].dataType

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch, text):
                words = Texts.of(part.column(text)).words()
                _, firsts, found = word_windows(words, size)
                rows = words.rows[firsts]
                new = np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(rows[new])), pa.array(found[new].astype(np.int64))], names=["doc", "spot"])

    held = docs.select(key, text).mapInArrow(spots, T.StructType([T.StructField("doc", kind), T.StructField("spot", T.LongType())]))
    held = held.groupBy("spot").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low <> high")
    cells = held.select((F.col("spot").bitwiseAND(SPOT_BITS - 1)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    known = np.zeros(SPOT_BITS // 64, np.uint64)
    known[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_groups(batch, text):
                texts = Texts.of(part.column(text))
                words = texts.words()
                keys, firsts, found = word_windows(words, size)
                bits = found & np.uint64(SPOT_BITS - 1)
                likely = (known[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
                keys, firsts, found = keys[likely], firsts[likely], found[likely]
                rows = words.rows[firsts]
                chars = np.concatenate([[0], np.cumsum(texts.characters())])
                before = chars[texts.offsets[rows]]
                fields = [firsts - np.searchsorted(words.rows, rows), chars[words.starts[firsts]] - before, chars[words.ends[firsts + size - 1]] - before, keys.astype(np.int64), found.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(rows)), *map(pa.array, fields)], names=["doc", "first", "start", "end", "content", "spot"])

    windows = docs.select(key, text).mapInArrow(run, T.StructType([T.StructField("doc", kind), *T.StructType.fromDDL("first long, start long, end long, content long, spot long")]))
    # Equal windows have equal spots, and so do most neighbours: dealt by spot, windows meet their
    # equals and can be joined with their neighbours before they are shuffled again.
    same = Window.partitionBy("spot", "content")
    held = windows.repartition("spot").withColumns({"keeper": F.min("doc").over(same), "other": F.max("doc").over(same)}).where("keeper <> other")
    # Windows that begin in the same stretch of `size` words overlap or touch.
    return held.groupBy("spot", "doc", "keeper", F.floor(F.col("first") / size).alias("stretch")).agg(
        F.min("first").alias("first"), (F.max("first") + size - 1).alias("last"), F.min("start").alias("start"), F.max("end").alias("end")).select(
        "doc", "first", "last", "start", "end", "keeper")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 30, threshold: float = THRESHOLD) -> DataFrame:
    """(key, start, length, n_words, removed, kept_in) for each passage shared by documents.

    A passage is a stretch of `min_words` words or more that other documents have too: the
    same words in a row, wherever they begin and end, or a run of similar paragraphs, which those
    shorter than a shingle do not interrupt. Where such stretches overlap or have at most GAP words
    between them they are one passage, so a passage with a changed word stays whole; each of its
    equal runs has at least half of `min_words`. The document with the smallest id keeps what is
    shared (`removed` is false there); `kept_in` names the keeper of the passage's beginning.
    Repetition within one document, NULL and empty texts give no rows. Rows with the same id
    count as one document. Other columns of `docs` play no part, whatever their names.
    A document can keep a passage whose beginning or end lies in a removed one.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = land(index_pieces(docs, "doc", "text"), "pieces")
    # Equal paragraphs have equal bands. As single numbers they are grouped by hash, without sorting.
    bands = [f"band{i}" for i in range(BANDS)]
    contents = found.groupBy("content").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), *[F.min(F.col("bands")[i]).alias(b) for i, b in enumerate(bands)])
    contents = land(contents, "contents")
    entries = contents.select(F.posexplode(F.array(*bands)).alias("band", "value"), F.col("content").alias("item"))
    entries = entries.select(F.xxhash64("band", "value").alias("bucket"), "item")

    def sets_of(items: DataFrame) -> DataFrame:
        held = contents.join(items, contents["content"] == items["item"], "left_semi")
        wanted = held.groupBy(F.col("first").alias("doc")).agg(F.collect_list("content").alias("wanted"))
        return _piece_sets(docs.join(wanted, "doc"), "text").dropDuplicates(["item"])

    _, classes = similar_groups(entries, sets_of, threshold)
    named = contents.join(classes.withColumnRenamed("item", "content"), "content", "left").select(
        "content", "first", "last", F.coalesce("group", "content").alias("class"))
    near = named.groupBy("class").agg(F.min("first").alias("keeper"), F.max("last").alias("other")).where("keeper <> other")
    shared = named.select("content", "class").join(near, "class").select("content", "keeper")
    rows = found.drop("bands").join(shared, "content").withColumn("removed", F.col("doc") != F.col("keeper"))
    order = Window.partitionBy("doc", "removed").orderBy("number", "start")
    runs = land(rows.withColumn("run", F.col("number") - F.row_number().over(order)).groupBy("doc", "removed", "run").agg(
        F.min("first").alias("first"), F.max(F.col("first") + F.col("n_words") - 1).alias("last"),
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"), F.min_by("keeper", "start").alias("keeper")), "runs")
    forget(found)
    forget(contents)
    equal = equal_windows(docs, "doc", "text", (min_words + 1) // 2).withColumn("removed", F.col("doc") != F.col("keeper"))
    order = Window.partitionBy("doc", "removed").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = runs.drop("run").unionByName(equal).withColumn("apart", F.coalesce(F.col("first") > reached + 1 + GAP, F.lit(True)).cast("long"))
    whole = parts.withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc", "removed", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last") - F.min("first") + 1).alias("n_words"), F.min_by("keeper", "first").alias("kept_in"))
    return whole.where(F.col("n_words") >= min_words).select(
        F.col("doc").alias(key), "start", (F.col("end") - F.col("start")).alias("length"), "n_words", "removed", "kept_in")


def remove_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their removed passages; those left without a word are dropped.

    Untouched documents stay exactly as they are.
    """
    cuts = passages.where("removed").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_cuts"))
    # Each cut gives the text before it; the last end gives the rest.
    start_of = lambda c, i: F.when(i == 0, F.lit(0)).otherwise(F.get(F.col("_cuts.start"), i - 1) + F.get(F.col("_cuts.length"), i - 1))
    before = F.transform("_cuts", lambda c, i: F.substring(F.col(text), (start_of(c, i) + 1).cast("int"), (c["start"] - start_of(c, i)).cast("int")))
    n = F.size("_cuts")
    rest = F.substring(F.col(text), (start_of(None, n) + 1).cast("int"), F.length(text))
    joined = docs.join(cuts, key, "left")
    changed = joined.withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.concat(F.array_join(before, ""), rest)))
    return changed.where(F.col("_cuts").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)
