"""Exact search for the vectors with the largest inner products, by vector approximation.

Every vector has a row of narrow cells beside its exact components: a few bits a component
that say between which bounds it lies. Searching scans the cells alone, which gives each
product a lower and an upper bound. Exact vectors are then read in the order of their upper
bounds: the most promising ones first, and after them only those that could still beat the
last of the best. The result is the same as that of a full comparison.

Queries and candidates meet in tiles of bounded size, so the work spreads evenly over tasks
and neither side has to fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import land


# Components are compared as whole numbers, floor(SCALE * x), held within +-LIMIT so that the
# product of two vectors of up to 500 components fits in 64 bits.
SCALE, LIMIT = 256, 1 << 27
# Each vector's components fall into at most so many cells.
_CELLS = 64
# Vectors in a tile on either side, and queries bounded together.
_CANDIDATES, _QUERIES, _TOGETHER = 1 << 14, 1 << 12, 256


def approximate(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, exact, cells, width): whole components, and cells of `width` numbers each.

    Rows whose vector is NULL or holds a NULL or non-finite component are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, cells, widths = [], [], []
            for row in batch.column("vector"):
                values = np.clip(np.floor(row.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -LIMIT, LIMIT).astype("<i4")
                width = 1 + 2 * int(np.abs(values).max(initial=0)) // _CELLS
                exact.append(values.tobytes())
                cells.append((values // width).astype(np.int8).tobytes())
                widths.append(width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(exact, pa.binary()), pa.array(cells, pa.binary()), pa.array(widths, pa.int32())],
                                             names=["id", "exact", "cells", "width"])

    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & whole).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, "id long, exact binary, cells binary, width int")


def _matrix(column: pa.ChunkedArray, kind: str, size: int) -> np.ndarray:
    """Packed rows as a matrix; shorter ones end in zeros."""
    rows = [np.frombuffer(x, kind) for x in column.to_pylist()]
    result = np.zeros((len(rows), size), kind)
    for i, row in enumerate(rows):
        result[i, :len(row)] = row
    return result


def _bounds(k: int):
    """Scan one tile: for every query the candidates whose product could be among its k largest."""
    def run(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = [pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "low": pa.array([], pa.float64()), "high": pa.array([], pa.float64())})]
        if len(queries) and len(candidates):
            size = max(len(x) for x in candidates["cells"].to_pylist())
            size = max(size, max(len(x) // 4 for x in queries["exact"].to_pylist()))
            asked, cells = _matrix(queries["exact"], "<i4", size).astype(np.float64), _matrix(candidates["cells"], "i1", size)
            width = candidates["width"].to_numpy().astype(np.float64)
            # The middle of each cell, and how far a component can lie from it.
            middle, off = cells * width[:, None] + (width[:, None] - 1) / 2, (width - 1) / 2
            ids, names = candidates["id"].to_numpy(), queries["id"].to_numpy()
            # Far above the rounding of any sum of this size.
            rounding = 1e-12 * size * (np.abs(middle).max() + 1)
            for at in range(0, len(asked), _TOGETHER):
                q = asked[at:at + _TOGETHER]
                products, reach = q @ middle.T, np.abs(q).sum(1)[:, None]
                slack = reach * off + reach * rounding
                low, high = products - slack, products + slack
                low[names[at:at + _TOGETHER, None] == ids] = -np.inf
                best = np.partition(low, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(q), 1), -np.inf)
                row, column = np.nonzero((high >= best) & (low > -np.inf))
                parts.append(pa.table({"query": names[at + row], "id": ids[column], "low": low[row, column], "high": high[row, column]}))
        return pa.concat_tables(parts)

    return run


def _read(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `score`, the exact product of the two vectors of each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for one, other in zip(batch.column("exact").to_pylist(), batch.column("asked").to_pylist()):
                x, y = np.frombuffer(one, "<i4").astype(np.int64), np.frombuffer(other, "<i4").astype(np.int64)
                n = min(len(x), len(y))
                scores.append(int(x[:n] @ y[:n]))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("id"), pa.array(scores, pa.int64())], names=["query", "id", "score"])

    exact = vectors.select("id", "exact")
    rows = pairs.select("query", "id").join(exact, "id").join(exact.select(F.col("id").alias("query"), F.col("exact").alias("asked")), "query")
    return rows.select("query", "id", "exact", "asked").mapInArrow(run, "query long, id long, score long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `is_query` picks, the k others with
    the largest inner products of floor(256 * component); ties go to the smaller id.

    All are given if there are fewer. Vectors that are NULL or hold NULL or non-finite
    components take no part; a shorter vector counts as if it ended in zeros. Ids should be
    unique. Other columns don't matter, and an empty table gives no rows.
    """
    # Of equal vectors only the first k (and the query itself) can be in a result.
    alike = Window.partitionBy("exact").orderBy("id")
    known = land(approximate(vectors, key, vector), "approximations")
    asked = land(vectors.where(is_query).select(F.col(key).cast("long").alias("id")).join(known, "id").select("id", "exact"), "queries")
    others = land(known.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    tiles, stripes = 1 + others.count() // _CANDIDATES, 1 + asked.count() // _QUERIES
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("id", "exact", dealt(stripes).alias("stripe"), every(tiles).alias("tile"))
    right = others.select("id", "cells", "width", dealt(tiles).alias("tile"), every(stripes).alias("stripe"))
    found = left.groupBy("tile", "stripe").cogroup(right.groupBy("tile", "stripe")).applyInArrow(_bounds(k), "query long, id long, low double, high double")
    found = land(found, "bounds")
    # First the k with the highest bounds, then whatever could still beat the last of them.
    by_query = Window.partitionBy("query")
    placed = found.withColumn("place", F.row_number().over(by_query.orderBy(F.col("high").desc(), "id")))
    first = land(_read(placed.where(F.col("place") <= k), known), "first-read")
    certain = first.groupBy("query").agg(F.min("score").alias("least"))
    rest = placed.where(F.col("place") > k).join(certain, "query").where(F.col("high") >= F.col("least"))
    scored = first.unionByName(_read(rest, known))
    rank = F.row_number().over(by_query.orderBy(F.col("score").desc(), "id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
