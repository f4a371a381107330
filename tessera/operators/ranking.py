"""Deterministic top-k and tail selections.

Every ranking here ends in a unique tie-breaker, so the chosen rows and their ranks do
not depend on partitioning or input order. ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only k rows per task
reach the final merge, so no full sort or large shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_folder


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of `df` under `order`, numbered 1..k in `rank_col` (first column).

    `order` must end in a key that is unique among the rows, or ranks of tied rows may
    swap between runs.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of `df` numbered 1..N under `order`, without gathering rows in one task.

    The rows are sorted once (Spark's distributed sort) and written to the shared folder
    with their partition and their place in it, so both the offsets of the partitions and
    the rows themselves come from the same cut of the data. Only one count per partition
    is combined in a single place. `order` must end in a unique key for the numbering to
    be deterministic.
    """
    path = fresh_folder(df.sparkSession, "ranked")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    # The upper bits hold the partition, the lower 33 the row's place in it.
    placed = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    ranked = placed.join(offsets, "_part").withColumn(rank_col, (F.col("_offset") + place + 1).cast("int"))
    return ranked.select(rank_col, *df.columns)


def tail_rows(df: DataFrame, key: str, n: int, position_col: str = "position") -> DataFrame:
    """The n rows with the largest `key`, in ascending key order, numbered 1..n."""
    last = df.orderBy(F.col(key).desc_nulls_last()).limit(n)
    numbered = last.withColumn(position_col, F.row_number().over(Window.orderBy(F.col(key).asc())))
    return numbered.select(position_col, *df.columns).orderBy(position_col)


def largest_distinct_keys(df: DataFrame, key: str, n: int) -> list:
    """The n largest distinct non-NULL values of `key`, largest first, from one scan.

    Each task streams its Arrow batches of the key column and keeps only its own n
    largest distinct values (so any number of copies of a key costs nothing); the few
    survivors of all tasks are then de-duplicated and the n largest kept. Spark has no
    built-in top-n-distinct aggregate, hence the per-task pandas step; it sees only the
    key column.
    """
    column = df.select(key).where(F.col(key).isNotNull())

    def keep_largest(batches):
        best = None
        for batch in batches:
            values = batch[key].to_numpy()
            if len(values) == 0:
                continue
            candidates = np.unique(values)[-n:]
            best = candidates if best is None else np.unique(np.concatenate([best, candidates]))[-n:]
        if best is not None:
            yield pd.DataFrame({key: best})

    survivors = column.mapInPandas(keep_largest, column.schema)
    return [r[0] for r in survivors.distinct().orderBy(F.col(key).desc()).limit(n).collect()]


def tail_distinct(df: DataFrame, key: str, n: int, position_col: str = "position") -> DataFrame:
    """The rows of the n largest distinct keys (rows equal in key are copies; one is kept),
    in ascending key order, numbered 1..n.

    The rows are found with a range filter on the key, which reaches the file scan.
    """
    last = largest_distinct_keys(df, key, n)
    if not last:
        return tail_rows(df.limit(0), key, n, position_col)
    rows = df.where(F.col(key) >= F.lit(last[-1])).dropDuplicates([key])
    return tail_rows(rows, key, n, position_col)
