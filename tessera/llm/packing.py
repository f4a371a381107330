"""Pack token sequences of fixed size so that every sequence costs about the same.

A piece of n tokens costs `linear` * n + `quadratic` * n * n, the shape of a transformer's
work on it. Documents are placed by falling length, each into the cheapest sequence that
has room; where only part fits, the rest moves on to the next cheapest. Every task packs
its own documents in blocks, so nothing is shuffled and memory is bounded by a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrays import groups

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold all tokens.

    The last tokens, too few for a full sequence, fill shorter ones whose sizes are powers
    of two. So no sequence has a gap, provided `capacity` is a power of two.
    """
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            rest.append((length - whole, doc, whole))
    total = sum(n for n, _, _ in rest)
    sizes = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length()) if total % capacity >> b & 1]
    cost = lambda n: linear * n + quadratic * n * n
    # A short sequence starts as if its missing part were taken already.
    open_ones = [(cost(capacity - size), sequence + i, size, 0) for i, size in enumerate(sizes)]
    heapq.heapify(open_ones)
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            spent, number, size, filled = heapq.heappop(open_ones)
            part = min(length, size - filled)
            pieces.append((doc, start, part, number, filled))
            if filled + part < size:
                heapq.heappush(open_ones, (spent + cost(part), number, size, filled + part))
            start, length = start + part, length - part
    return pieces


def pack(encoded: DataFrame, doc: str = "doc_id", ids: str = "ids", capacity: int = 2048, linear: float = 1.0,
         quadratic: float = 1 / 4096, block_tokens: int = 1 << 20,
         make_ids: Callable[[], Callable[[pa.Array], list[bytes]]] | None = None) -> DataFrame:
    """One row per piece: the document, where the piece starts in it, its packed ids, and
    its sequence and offset there.

    Documents without ids (NULL or empty) have no piece. Rows that repeat a document id are
    packed each on its own. Sequence ids are unique over the whole result. If the column
    `ids` still holds texts, `make_ids` is called once per task for a function that turns
    them into packed ids, which saves sending the ids to another Python worker.
    """
    schema = T.StructType([encoded.schema[doc], *T.StructType.fromDDL(PIECES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, keys, packed, waiting = TaskContext.get().partitionId() << 36, [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            lengths = [len(p) // 4 for p in packed]
            pieces = assign(lengths, capacity, linear, quadratic)
            at, start, length, number, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            values = [packed[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
            columns = [pa.array(keys, kind).take(pa.array(at)), start, length, pa.array(values, pa.binary()),
                       np.array(lengths, np.int64)[at], number + first, offset]
            first += int(number.max(initial=-1)) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

        as_ids = make_ids() if make_ids else pa.Array.to_pylist
        for part in chain.from_iterable(groups(batch, ids) for batch in batches):
            kind = part.column(doc).type
            for key, value in zip(part.column(doc).to_pylist(), as_ids(part.column(ids))):
                keys.append(key)
                packed.append(value or b"")
                waiting += len(packed[-1]) // 4
                if waiting >= block_tokens:
                    yield flush()
                    keys, packed, waiting = [], [], 0
        if keys:
            yield flush()

    return encoded.select(doc, ids).mapInArrow(run, schema)
