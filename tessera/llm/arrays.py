"""Whole columns of text as NumPy arrays of bytes, words and shingles.

Work on texts happens inside Spark tasks, one Arrow batch at a time. The helpers here
turn a batch into flat arrays (one entry per byte, word or shingle, with the row it
belongs to), so no Python code runs per word. A word is a run of characters other than
ASCII white space (space and U+0009 to U+000D).
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are worked on in groups of about this many bytes, so memory does not depend on
# how many rows an Arrow batch holds. One longer text is a group of its own.
GROUP_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def map_texts(df: DataFrame, text: str, schema: str, make: Callable[[], Callable[[pa.Array], Sequence]],
              keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from the text column, a group of rows at a time.

    `make` runs once per task and returns the function that takes the texts (NULL already
    turned into '') and gives one array per field of `schema`. `keep` names the input
    columns to return (default: all); one with the name of a new column is replaced.
    """
    new = T.StructType.fromDDL(schema)
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name not in new.names]
    names, added = [f.name for f in kept], new.names
    df = df.select(*[df[n] for n in dict.fromkeys([*names, text])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in groups(batch, text):
                values = compute(part.column(text).fill_null(""))
                columns = [part.column(n) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, *map(as_arrow, values)], names=[*names, *added])

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))


def as_arrow(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def groups(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batch whose texts come to about GROUP_BYTES together."""
    give_back_memory()
    if not batch.num_rows:
        return
    ends = np.cumsum(byte_lengths(batch.column(text)))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def give_back_memory() -> None:
    """Return free space to the system: a worker process outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    # Only some C libraries have this.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Texts:
    """The bytes of several texts one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        texts = texts.fill_null("")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Sum per text of a value per byte."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters(self) -> np.ndarray:
        """True at the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        up, down = _powers(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> Words:
        space = _SPACE[self.data]
        first = ~space
        first[1:] &= space[:-1]
        inner = self.offsets[(self.offsets < len(self.data)) & (self.offsets > 0)]
        first[inner] = ~space[inner]
        last = ~space
        last[:-1] &= space[1:]
        last[inner - 1] = ~space[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(self.rows(starts), starts, ends, self.hashes(starts, ends))


@dataclass
class Words:
    """One entry per word: its text's row, its byte range, and a hash of its spelling."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of `size` words in a row, and the number of each one's first word."""
        if len(self) < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        n = len(self) - size + 1
        up, down = _powers(len(self))
        total = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.keys * down[:len(self)], out=total[1:])
        keys = (total[size:] - total[:n]) * up[size - 1:len(self)]
        firsts = np.flatnonzero(self.rows[:n] == self.rows[size - 1:])
        return mix(keys[firsts]), firsts


_cache = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next call."""
    if len(_cache[0]) < n:
        size = max(n, GROUP_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _cache[i] = np.cumprod(steps, dtype=np.uint64)
    return _cache


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as numbers above 0 and at most 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)
