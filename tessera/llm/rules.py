"""Quality rules: counts over whole texts, and distance from how a language usually looks.

A text is compared with references built from the whole corpus: how often each kind of
character occurs, and how often each of a language's commonest words does. The measure is
the Jensen-Shannon distance (0 to 1). It says little about short texts, so each rule
applies from a minimum number of words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import Texts, Words, groups, map_texts, mix

SYMBOLS = b"#*$%&|<>"
# Words are counted by a hash into this many bins; rare words hardly weigh on a common one's.
WORD_BINS = 1 << 16
COMMON_WORDS = 100
# Lower case, upper case, digits, white space, sentence marks, other marks, symbols, other scripts.
_CLASSES = np.full(256, 5)
for _class, _signs in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:?!"]):
    _CLASSES[list(_signs)] = _class
_CLASSES[list(SYMBOLS)] = 6
_CLASSES[192:] = 7
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters of any script with white space, digits, sentence marks, other marks, symbols.
_KINDS = np.eye(5)[[0, 0, 1, 0, 2, 3, 4, 0]]
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def count_rules(texts: Texts, words: Words) -> list[np.ndarray]:
    """The five counts of COUNTS for each text."""
    n = len(texts)
    n_words = np.bincount(words.rows, minlength=n)
    spaces = np.isin(texts.data, np.frombuffer(b" \t\n\r\v\f", np.uint8))
    symbols = np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8))
    return [n_words, texts.sums(texts.characters() & ~spaces), texts.sums(symbols),
            _repeated_lines(texts, words), _repeated_words(words, n)]


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    cuts = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1][np.diff(texts.offsets) > 0], cuts + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(cuts, len(texts.data))[np.searchsorted(cuts, starts)], texts.offsets[texts.rows(starts) + 1])
    held = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[held], ends[held]
    rows = texts.rows(starts)
    firsts = np.unique(_within(texts.hashes(starts, ends), rows), return_index=True)[1]
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[firsts], minlength=len(texts))


def _repeated_words(words: Words, n: int, size: int = 3) -> np.ndarray:
    """Words in a window of `size` words that occurs twice or more in their text."""
    keys, firsts = words.shingles(size)
    _, back, counts = np.unique(_within(keys, words.rows[firsts]), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words) + size, bool)
    for i in range(size):
        inside[firsts[counts[back] > 1] + i] = True
    return np.bincount(words.rows[inside[:len(words)]], minlength=n)


def _within(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal keys of the same text."""
    return mix(keys ^ mix(rows.astype(np.uint64)))


def histograms(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, characters of each class; per word, its bin without regard to case."""
    keys = texts.rows(np.arange(len(texts.data))) * 8 + _CLASSES[texts.data]
    keys = keys[texts.characters()]
    lower = Texts(_LOWER[texts.data], texts.offsets)
    return (np.bincount(keys, minlength=8 * len(texts)).reshape(-1, 8),
            (lower.hashes(words.starts, words.ends) % np.uint64(WORD_BINS)).astype(np.int64))


def references(docs: DataFrame, text: str = "text", language: str = "lang", min_documents: int = 20, min_words: int = 5000) -> dict:
    """Character and common-word shares of each language, over all documents.

    Every text has the same weight, however long. A task sends one row per language and bin,
    so what is shuffled does not grow with its texts. Every language with at least
    `min_documents` texts and `min_words` words gets a reference, so that no odd text is its
    own measure; NULL names no language. Texts are compared with the nearest reference,
    whatever their own language is said to be.
    """
    def rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "bin", "weight"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in groups(batch, text):
                texts, names = Texts.of(part.column(text)), np.array(part.column(language).to_pylist(), object)
                words = texts.words()
                classes, bins = histograms(texts, words)
                n_words = np.bincount(words.rows, minlength=len(texts))
                for name in set(names):
                    own = (names == name) & (n_words > 0)
                    total = totals.setdefault(name, np.zeros(WORD_BINS + 10, np.int64))
                    chars = classes[own]
                    total[WORD_BINS + 8:] += own.sum(), n_words[own].sum()
                    total[WORD_BINS:WORD_BINS + 8] += (1e6 * chars / chars.sum(1, keepdims=True)).astype(np.int64).sum(0)
                    of_own = own[words.rows]
                    np.add.at(total, bins[of_own], (1e6 / n_words[words.rows[of_own]]).astype(np.int64))
                # Many names at once would take much memory.
                if len(totals) > 64:
                    yield from rows(totals)
                    totals = {}
        yield from rows(totals)

    parts = docs.where(F.col(language).isNotNull()).select(F.col(text), F.col(language).cast("string").alias(language)).mapInArrow(run, "lang string, bin long, weight long")
    bins = parts.groupBy("lang", "bin").agg(F.sum("weight").alias("weight"))
    size = lambda i: F.max(F.when(F.col("bin") == WORD_BINS + i, F.col("weight")))
    large = bins.where(F.col("bin") >= WORD_BINS + 8).groupBy("lang").agg(size(8).alias("documents"), size(9).alias("words"))
    large = large.where((F.col("documents") >= min_documents) & (F.col("words") >= min_words)).select("lang")
    bins = bins.where(F.col("bin") < WORD_BINS + 8)
    rank = F.row_number().over(Window.partitionBy("lang", F.col("bin") >= WORD_BINS).orderBy(F.desc("weight"), "bin"))
    total = F.sum("weight").over(Window.partitionBy("lang", F.col("bin") >= WORD_BINS))
    kept = bins.withColumns({"rank": rank, "total": total}).where(F.col("rank") <= COMMON_WORDS)
    found: dict = {}
    for row in kept.join(large, "lang").select("lang", "bin", "weight", "total").orderBy("bin").collect():
        chars, common = found.setdefault(row["lang"], (np.zeros(8), {}))
        if row["bin"] >= WORD_BINS:
            chars[row["bin"] - WORD_BINS] = row["weight"] / row["total"]
        else:
            common[row["bin"]] = row["weight"] / row["total"]
    return found


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of p from q."""
    middle = (p + q) / 2
    part = lambda x: np.sum(np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0), axis=-1)
    return np.sqrt(np.maximum((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0))


def distances(texts: Texts, words: Words, found: dict) -> list[np.ndarray]:
    """Distance of each text's characters, common words and kinds of characters from the nearest language's.

    Clean text has much the same kinds of characters in all languages, known or not.
    """
    classes, bins = histograms(texts, words)
    classes = classes / np.maximum(classes.sum(1, keepdims=True), 1)
    n_words = np.maximum(np.bincount(words.rows, minlength=len(texts)), 1)
    best = [np.ones(len(texts))] * 3
    for chars, common in found.values():
        places = np.full(WORD_BINS, len(common))
        places[list(common)] = np.arange(len(common))
        width = len(common) + 1
        counts = np.bincount(words.rows * width + places[bins], minlength=width * len(texts)).reshape(-1, width)
        usual = np.array([*common.values(), 0])
        usual[-1] = max(0, 1 - usual.sum())
        best = [np.minimum(best[0], distance(classes, chars)), np.minimum(best[1], distance(counts / n_words[:, None], usual)),
                np.minimum(best[2], distance(classes @ _KINDS, chars @ _KINDS))]
    return best


def judge(docs: DataFrame, found: dict, text: str = "text", keep: list[str] | None = None, min_words: int = 50,
          max_repeat_percent: int = 50, max_char_distance: float = 0.17, max_word_distance: float = 0.37,
          noise: float = 1.0, min_compared: int = 50, language: str = "lang") -> DataFrame:
    """Add the counts, both distances, `base_failed` and `kept`.

    A text fails the base rules with fewer than `min_words` words, or if more than
    `max_repeat_percent` of them lie in repeated three-word windows. The distances decide
    about texts of `min_compared` words or more; a histogram of n words strays by chance in
    proportion to 1 / sqrt(n), so `noise` / sqrt(n) is added to both limits. NULL counts as a text without words.
    In a named language without a reference, words and letters say nothing; beside the base
    rules, only a text's kinds of characters are compared, by the limit for characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def make():
        found = shared.value

        def compute(column: pa.Array):
            texts = Texts.of(column)
            words = texts.words()
            counts = count_rules(texts, words)
            n_words, n_repeat = counts[0], counts[4]
            chars, common, kinds = distances(texts, words, found)
            failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)
            chance = noise / np.sqrt(np.maximum(n_words, 1))
            odd = (n_words >= min_compared) & ((chars > max_char_distance + chance) | (common > max_word_distance + chance))
            strange = (n_words >= min_compared) & (kinds > max_char_distance + chance)
            return [*counts, chars, common, failed, odd & bool(found), strange & bool(found)]

        return compute

    keep = docs.columns if keep is None else keep
    rows = map_texts(docs, text, COUNTS + ", char_distance double, word_distance double, base_failed boolean, _odd boolean, _strange boolean", make, [*keep, language])
    compared = F.col(language).isNull() | F.col(language).cast("string").isin(list(found))
    rows = rows.withColumn("kept", ~F.col("base_failed") & ~F.when(compared, F.col("_odd")).otherwise(F.col("_strange")))
    return rows.drop("_odd", "_strange", *{language}.difference(keep))
