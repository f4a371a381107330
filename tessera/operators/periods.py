"""Comparing measures across two periods.

A period table holds one row per entity and one column per (measure, period). These
operators aggregate the whole table in one pass: per-partition partial sums, one small
exchange, and a final merge, so their cost is a single scan whatever the table size.
Exact copies of an entity row are removed first, by the entity key only, which keeps
the deduplication shuffle one column wide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rounding import ratio


def distinct_entities(df: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per entity key, keeping `columns`.

    Rows equal in the key are copies, so any one of them stands for the entity.
    The hash aggregate behind ``dropDuplicates`` combines copies on the map side first,
    so a heavily repeated key does not pile up in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = keys + [c for c in columns if c not in keys]
    return df.select(*wanted).dropDuplicates(keys)


def period_totals(df: DataFrame, a: str, b: str) -> DataFrame:
    """Sum of period a, sum of period b, and the sum of the two sums.

    Each sum is over non-NULL values and NULL when a column has none; the total is
    the sum of the two sums (not a per-row sum, which would drop rows with one NULL).
    """
    sums = df.agg(F.sum(a).cast("long").alias("period_a"), F.sum(b).cast("long").alias("period_b"))
    return sums.select("period_a", "period_b", (F.col("period_a") + F.col("period_b")).alias("total"))


def with_shares(totals: DataFrame, digits: int = 2, leading: Sequence[str] = ()) -> DataFrame:
    """Add each period's percentage of the total, exact and rounded half up.

    The share is NULL, not an error, when the total is 0 or NULL. `leading` columns
    (such as a measure name) are kept in front.
    """
    hundredfold = lambda c: F.col(c).cast("decimal(38,0)") * 100
    pct_a = ratio(hundredfold("period_a"), F.col("total"), digits)
    pct_b = ratio(hundredfold("period_b"), F.col("total"), digits)
    return totals.select(
        *leading,
        "period_a",
        pct_a.alias("period_a_pct"),
        "period_b",
        pct_b.alias("period_b_pct"),
        "total",
    )


def period_shares(df: DataFrame, a: str, b: str, digits: int = 2) -> DataFrame:
    """(period_a, period_a_pct, period_b, period_b_pct, total) for one measure."""
    return with_shares(period_totals(df, a, b), digits)


def period_report(df: DataFrame, measures: Mapping[str, tuple[str, str]], digits: int = 2) -> DataFrame:
    """Shares of several measures as one report, one row per measure, from one scan.

    `measures` maps a measure name to its (period a, period b) columns. All sums are
    computed by a single aggregate and then unpivoted with ``stack``.
    """
    aggs = []
    for i, (a, b) in enumerate(measures.values()):
        aggs += [F.sum(a).cast("long").alias(f"a{i}"), F.sum(b).cast("long").alias(f"b{i}")]
    sums = df.agg(*aggs)
    parts = ", ".join(f"'{name}', a{i}, b{i}" for i, name in enumerate(measures))
    long_form = sums.selectExpr(f"stack({len(measures)}, {parts}) AS (measure, period_a, period_b)")
    totals = long_form.withColumn("total", F.col("period_a") + F.col("period_b"))
    return with_shares(totals, digits, leading=["measure"])


def column_means(df: DataFrame, columns: Mapping[str, str], digits: int = 0, mode: str = "half_up") -> DataFrame:
    """One row with the mean of each column, as an exact fraction, rounded.

    `columns` maps an output name to an input column. Each mean is sum/count over the
    column's non-NULL values (NULL when it has none), rounded to `digits` decimals with
    `mode` ``half_up`` or ``half_even``.
    """
    aggs = []
    for i, source in enumerate(columns.values()):
        aggs += [F.sum(source).alias(f"s{i}"), F.count(source).alias(f"n{i}")]
    sums = df.agg(*aggs)
    return sums.select(
        *[
            ratio(F.col(f"s{i}"), F.col(f"n{i}"), digits, mode).alias(name)
            for i, name in enumerate(columns)
        ]
    )
