"""Near-duplicate documents: dart-throwing MinHash signatures, banded and then verified.

Two texts are near copies if their five-word shingles, weighted by how often each occurs, have
a Jaccard similarity of 0.8 or more. Equal texts count once on the way, so a text copied a million times costs no
more than its own row; only texts that share a band of their signatures are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import Texts, map_texts, mix
from tessera.llm.darts import signatures
from tessera.llm.groups import similar_groups
from tessera.session import land

SHINGLE, THRESHOLD = 5, 0.8
# 16 bands of 4: a pair at the threshold shares one with probability 0.9998.
BANDS, ROWS = 16, 4


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of the distinct shingles, sorted by text and shingle.

    A text with fewer words than a shingle has one shingle, of all its words.
    """
    words = texts.words()
    keys, firsts = words.shingles(size)
    rows = words.rows[firsts]
    counts = np.bincount(words.rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        starts = np.searchsorted(words.rows, short)
        whole = [mix(np.cumsum(words.keys[a:a + n] * np.uint64(2 * n + 1)))[-1] for a, n in zip(starts, counts[short])]
        keys, rows = np.append(keys, np.array(whole, np.uint64)), np.append(rows, short)
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[:len(keys)])
    return rows[new], keys[new], np.diff(np.append(new, len(keys)))


def packed_sets(texts: Texts, size: int = SHINGLE) -> list[bytes]:
    """Each text's shingles as sorted, distinct, packed unsigned 32-bit hashes.

    A shingle's second and later occurrences have hashes of their own, so what two texts share
    is weighted by the counts in both.
    """
    rows, keys, counts = shingle_sets(texts, size)
    rows, keys = np.repeat(rows, counts), np.repeat(keys, counts)
    nth = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = np.where(nth > 0, mix(keys + nth.astype(np.uint64)), keys)
    bounds, short = np.searchsorted(rows, np.arange(len(texts) + 1)), (keys >> np.uint64(32)).astype("<u4")
    return [np.unique(short[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def band_keys(texts: Texts, bands: int, rows: int) -> pa.Array:
    """For each text the hashes of its signature's bands; none for a text without words."""
    of, keys, counts = shingle_sets(texts)
    signs = signatures(of, keys, counts.astype(float), len(texts), bands * rows)
    total = np.zeros((len(texts), bands), np.uint64)
    for i in range(rows):
        total = mix(total + signs[:, i::rows] + np.arange(bands, dtype=np.uint64))
    held = np.bincount(of, minlength=len(texts)) > 0
    offsets = np.concatenate([[0], np.cumsum(held * bands)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(total[held].astype(np.int64).ravel()))


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                      bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, class_id, n_links_checked, copies) for every row of `docs`.

    The class is the smallest id in the group; a text without near copies is its own class.
    `n_links_checked` counts the different texts that were compared with the row's own and found
    similar; texts already known to be of one group are not compared, so there may be more.
    `copies` counts the rows with exactly its text. NULL and empty texts equal each other. Rows with equal
    ids all stay.
    """
    signed = map_texts(docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("body")).withColumn("content", F.md5("body")), "body", "bands array<long>",
                       lambda: lambda texts: [band_keys(Texts.of(texts), bands, rows)], ["doc", "content"])
    signed = land(signed, "signatures")
    texts = signed.groupBy("content").agg(F.min("doc").alias("item"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    texts = land(texts, "texts")
    entries = texts.select("item", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("bucket"), "item")

    def sets_of(items: DataFrame) -> DataFrame:
        bodies = docs.select(F.col(key).alias("item"), text).join(items, "item", "left_semi").dropDuplicates(["item"])
        return map_texts(bodies, text, "members binary", lambda: lambda column: [packed_sets(Texts.of(column))], ["item"])

    links, groups = similar_groups(entries, sets_of, threshold)
    ends = links.select(F.col("a").alias("item"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("item"), F.col("a").alias("other")))
    counted = ends.distinct().groupBy("item").agg(F.count("*").alias("n_links_checked"))
    found = texts.select("content", "item", "copies").join(groups, "item", "left").join(counted, "item", "left")
    found = found.select("content", F.coalesce("group", "item").alias("class_id"), F.coalesce("n_links_checked", F.lit(0)).alias("n_links_checked"), "copies")
    return signed.select("doc", "content").join(found, "content").select(F.col("doc").alias(key), "class_id", "n_links_checked", "copies")
