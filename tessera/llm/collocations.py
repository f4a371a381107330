"""Phrases whose words stand together more often than their parts would suggest.

Counts are kept the way external language-model builders keep them: as streams sorted by
phrase. Tasks count the phrases of a million words at a time and send them on in blocks in
prefix order, so a phrase crosses the network once a chunk and never as a row of its own. Phrases
that are frequent enough then meet their parts in merge joins: in prefix order every phrase
stands beside its first words, in suffix order beside its last ones, and the same joins show
the longer phrases that extend a shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import Texts, byte_lengths, groups, mix
from tessera.session import land

# What a text is cut at: these characters end a piece, space and tab end a word.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\x0b\x0c\r", b" \t"
NO_LANGUAGE = "und"
# Text counted together in a task, and text that one group of phrases stems from, in bytes.
_CHUNK_BYTES, _GROUP_BYTES = 4 << 20, 8 << 20
# Words numbered together; keys hold the number of a phrase and of the word after it.
_CHUNK_WORDS, _BITS = 1 << 20, 21
_TABLE = np.array([10 if b in PIECE_ENDS else 32 if b in WORD_ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A to Z in lower case, and the number of each one's piece."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    data = _TABLE[Texts.of(joined).data]
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, np.cumsum(data == 10)[starts]


def count_phrases(words: pa.Array, pieces: np.ndarray, longest: int, starts: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Phrases that begin at one of the first `starts` words: for each length the different
    ones in prefix order, their counts, and a hash of each that only serves to deal them out."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    names, place = coded.dictionary.take(order), np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    ids = place[coded.indices.to_numpy()]
    texts = Texts.of(names)
    spread = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
    phrases, heads, phrase_spread = names, ids[:starts], spread
    yield names, np.bincount(heads, minlength=len(names)), spread
    for n in range(2, longest + 1):
        last = np.full(starts, -1)
        reach = min(starts, len(ids) - n + 1)
        last[:reach] = np.where(pieces[n - 1:n - 1 + reach] == pieces[:reach], ids[n - 1:n - 1 + reach], -1)
        # Where a piece ends too early there is no phrase of this length, nor a longer one.
        keys = np.where((heads >= 0) & (last >= 0), heads << _BITS | last, -1)
        found, heads, counts = np.unique(keys, return_inverse=True, return_counts=True)
        none = int(len(found) and found[0] < 0)
        found, counts, heads = found[none:], counts[none:], heads - none
        first, last = found >> _BITS, found & ((1 << _BITS) - 1)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), names.take(pa.array(last)), " ")
        phrase_spread = mix(phrase_spread[first] * np.uint64(31) + spread[last])
        yield phrases, counts, phrase_spread


def _blocks(lang: str, texts: list[pa.Array], longest: int, n_groups: int) -> Iterator[pa.RecordBatch]:
    """For each chunk of words a row per group: its phrases, and how often each occurs."""
    words, pieces = cut_words(pa.concat_arrays(texts))
    for at in range(0, len(words), _CHUNK_WORDS):
        starts = min(_CHUNK_WORDS, len(words) - at)
        part = slice(at, at + starts + longest - 1)
        phrases, counts, spread = zip(*count_phrases(words[part], pieces[part], longest, starts))
        phrases, counts = pa.concat_arrays(phrases), np.concatenate(counts)
        group = (np.concatenate(spread) % np.uint64(n_groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        order = order[counts[order] > 0]
        held, bounds = np.unique(group[order], return_index=True)
        bounds = np.append(bounds, len(order)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), phrases.take(pa.array(order))), "\n")
        packed = counts[order].astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(held)), pa.array(held), joined, pa.array([packed[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
            names=["lang", "group", "phrases", "counts"])


def phrase_counts(docs: DataFrame, longest: int, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to `longest` words that occurs `least` times.

    One more row for each language and group has no phrase and 0 words. Its n counts all
    words there, so that the sum is the number of words in the language. The number of
    groups follows the amount of text, so one always fits in memory.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_groups = 1 + size // _GROUP_BYTES
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        sizes: dict[str, int] = {}
        for part in (part for batch in batches for part in groups(batch, "text")):
            for value in pc.unique(part.column("lang")).to_pylist():
                own = part.column("text").filter(pc.equal(part.column("lang"), value))
                held.setdefault(value, []).append(own)
                sizes[value] = sizes.get(value, 0) + int(byte_lengths(own).sum())
            most = max(sizes, key=sizes.get)
            if sizes[most] > _CHUNK_BYTES or sum(sizes.values()) > 4 * _CHUNK_BYTES:
                del sizes[most]
                yield from _blocks(most, held.pop(most), longest, n_groups)
                # Chunks leave large gaps behind, which Arrow would keep for itself.
                pa.default_memory_pool().release_unused()
        for value, own in held.items():
            yield from _blocks(value, own, longest, n_groups)

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        phrases = pa.chunked_array([pc.split_pattern(c, "\n").flatten() for c in table["phrases"].chunks], pa.string())
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").astype(np.int64)
        total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        words = pc.add(pc.count_substring(total["phrase"], " "), pa.scalar(1, pa.int32()))
        all_words = pc.sum(total["n_sum"].filter(pc.equal(words, 1))).as_py() or 0
        total = pa.table({"phrase": total["phrase"], "words": words, "n": total["n_sum"]}).filter(pc.greater_equal(total["n_sum"], least))
        total = pa.concat_tables([total, pa.table({"phrase": [None], "words": [0], "n": [all_words]}, total.schema)])
        return total.add_column(0, "lang", pa.array([key[0].as_py()] * len(total), pa.string()))

    blocks = rows.mapInArrow(count, "lang string, group long, phrases string, counts binary")
    return blocks.groupBy("lang", "group").applyInArrow(add_up, "lang string, phrase string, words int, n long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` strongest phrases.

    A phrase has 2 to `longest` words and occurs `a` >= `least` times. Cut in two, with l and r
    occurrences of its parts, it scores floor(1000000 * a * a / (l * r)); the lowest-scoring
    cut counts, the first of equal ones. Phrases of which `covered` percent lie in one longer
    phrase are left out, whether or not that one is reported. n counts the language's words.

    NULL texts are empty and a NULL language is 'und'; repeated rows count each time, other
    columns don't matter, and an empty table gives no rows. Texts may have any length.
    """
    counted = land(phrase_counts(docs, longest, least, text, lang), "phrase-counts")
    grams = counted.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = grams.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    firsts = grams.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = grams.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(firsts.hint("merge"), ["lang", "first"]).join(rests.hint("merge"), ["lang", "rest"])
    cuts = land(cuts, "phrase-cuts")
    # A phrase is most frequent among those one word longer, so these settle whether it is covered.
    longer = cuts.where("words > 2").withColumn("a", F.col("a") * 100)
    inside = longer.where((F.col("k") == F.col("words") - 1) & (F.col("a") >= F.col("l") * covered)).select("lang", F.col("first").alias("phrase"))
    inside = inside.unionByName(longer.where((F.col("k") == 1) & (F.col("a") >= F.col("r") * covered)).select("lang", F.col("rest").alias("phrase")))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1000000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = weakest.join(inside.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = counted.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
