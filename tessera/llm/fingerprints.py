"""Fingerprints of documents that survive insertions and removals.

A rolling gear hash over the last 32 bytes picks chunk boundaries from the content, so an
edit moves only the boundaries near it. Boundaries are rare up to the usual chunk size and
frequent after it, which keeps sizes close to it. The fingerprint is the set of chunk
digests with their lengths; what two fingerprints share, by length, measures containment.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrays import Texts, map_texts, mix

# Bytes in the shortest chunk (and in the hash's reach), the usual and the longest one.
SHORTEST, USUAL, LONGEST = 32, 96, 512
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_CHUNK = np.dtype([("digest", "<u8"), ("length", "<u4")])


def boundaries(texts: Texts) -> np.ndarray:
    """Ends of all chunks, text after text."""
    rolled, reach = _GEAR[texts.data], 1
    while reach < SHORTEST:
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    rare = (np.flatnonzero(rolled < 2**32 // (4 * USUAL)) + 1).tolist()
    frequent = (np.flatnonzero(rolled < 2**32 // (USUAL // 4)) + 1).tolist()
    ends = []
    for at, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        while at < end:
            cut = min(at + LONGEST, end)
            for places, low, high in ((rare, at + SHORTEST, at + USUAL), (frequent, at + USUAL, at + LONGEST)):
                i = bisect_left(places, low)
                if i < len(places) and places[i] < min(high, cut):
                    cut = places[i]
                    break
            ends.append(cut)
            at = cut
    return np.array(ends, np.int64)


def fingerprints(texts: Texts) -> list[str]:
    """One string per text: its distinct chunks in the order of their digests."""
    ends = boundaries(texts)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    rows, digests = texts.rows(starts), texts.hashes(starts, ends)
    order = np.lexsort((digests, rows))
    rows, digests, sizes = rows[order], digests[order], (ends - starts)[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | np.append(True, digests[1:] != digests[:-1])[:len(rows)])
    chunks = np.empty(len(new), _CHUNK)
    chunks["digest"], chunks["length"] = digests[new], np.add.reduceat(sizes, new) if len(new) else 0
    bounds = np.searchsorted(rows[new], np.arange(len(texts) + 1))
    return [b64encode(chunks[a:b].tobytes()).decode() for a, b in zip(bounds[:-1], bounds[1:])]


def containment(one: str, other: str) -> float:
    """The share of the smaller text's chunks, by length, that the other text has too.

    Equal fingerprints give 1, two empty ones included; an empty and another one give 0.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(b64decode(x), _CHUNK) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    _, i, j = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    shared = np.minimum(a["length"][i], b["length"][j]).sum()
    return float(shared / min(a["length"].sum(), b["length"].sum()))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of the whole text; NULL and empty texts get an empty one."""
    return map_texts(docs, text, f"`{name}` string", lambda: lambda texts: [fingerprints(Texts.of(texts))], keep)


def compare(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of fingerprint columns: how much they share (0 to 1)."""
    kept = [f for f in docs.schema if f.name not in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [pa.array([containment(a or "", b or "") for a, b in zip(batch.column(x).to_pylist(), batch.column(y).to_pylist())], pa.float64())
                      for x, y in pairs.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *shares], names=[*(f.name for f in kept), *pairs])

    return docs.mapInArrow(run, T.StructType([*kept, *(T.StructField(n, T.DoubleType()) for n in pairs)]))
