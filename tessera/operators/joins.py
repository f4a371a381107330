"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffled join sends every row of a key to one task, so a key holding a third of a
large table makes one task do a third of the work. Here every key that would alone fill a
task is found first with an exact per-key count (combined per task before its small
shuffle); the rows of those keys join a broadcast of their few matching rows from the other
side, with no shuffle at all, and the remaining rows take the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import land

# A table counts as dealt out to so many tasks at least.
LEAST_TASKS = 200


def hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """The non-NULL keys with more rows than a task gets on average, of which there are fewer
    than `tasks` (default: the session's shuffle partitions, at least LEAST_TASKS)."""
    tasks = tasks or max(LEAST_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = land(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")), "key-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return land(counts.where(F.col("n") * tasks > total).select(key), "hot-keys")


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "inner", tasks: int | None = None) -> DataFrame:
    """Inner or left equi-join of `big` and `small` on `key`, with hot keys of `big` joined apart.

    `key` must be unique in `small`, so what is broadcast holds at most one row per hot key:
    fewer rows than `tasks`, however large the tables are.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    hot = hot_keys(big, key, tasks)
    known = big.where(F.col(key).isNotNull())
    if hot.isEmpty():
        parts = known.join(small, key, how)
    else:
        hot = F.broadcast(hot)
        hot_part = known.join(hot, key, "left_semi").join(F.broadcast(small.join(hot, key, "left_semi")), key, how)
        parts = hot_part.unionByName(known.join(hot, key, "left_anti").join(small, key, how))
    # Rows without a key match nothing, so they need no shuffle either.
    return parts if how == "inner" else parts.unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)
