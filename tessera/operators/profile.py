"""Data-quality profiles, frequency tables, contingency tables and previews.

A table profile is a few aggregates over the table: one for every count, NaN count,
moment and extreme of every column, and one per batch of columns for the exact
distinct counts (Spark expands the rows once per distinct-counted column, so the
batches bound that expansion). Each one-row result is unpivoted into one row per
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from tessera.functions.moments import stddev_whole
from tessera.functions.text import shorten
from tessera.operators.ranking import rank_all

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
_FLOATING = (FloatType, DoubleType)
_WHOLE_NUMBERS = (ByteType, ShortType, IntegerType, LongType)

PROFILE_COLUMNS = (
    "table_name", "column_name", "rows", "non_null", "null_count", "nan_count",
    "distinct_count", "mean", "stddev", "min", "max",
)


def table_profile(
    df: DataFrame, table_name: str, columns: Sequence[str] | None = None, distinct_batch: int = 8
) -> DataFrame:
    """One row per column: counts, NULLs, NaNs, exact cardinality and summary statistics.

    * ``non_null`` counts non-NULL values (NaN included); ``nan_count`` is the number of
      NaNs for FLOAT and DOUBLE columns and NULL for other types.
    * ``distinct_count`` counts NULL as one value and NaN as one value.
    * ``mean``, ``stddev`` (sample), ``min`` and ``max`` are over non-NULL, non-NaN
      values of numeric columns as doubles, and NULL for text and other types or when
      no value remains (``stddev`` also with a single value).

    The plain statistics and the exact distinct counts are separate aggregates: mixing
    them would make Spark repeat every row once more for the plain statistics on top of
    once per distinct-counted column. Distinct counts run `distinct_batch` columns per
    aggregate, which bounds that repetition for wide tables. Each aggregate is unpivoted
    to one row per column and the small results are joined on the column name.
    """
    columns = list(columns or df.columns)
    stats: list[Column] = [F.count(F.lit(1)).alias("rows")]
    distinct: list[Column] = []
    for i, name in enumerate(columns):
        dtype = df.schema[name].dataType
        c = F.col(f"`{name}`")
        stats.append(F.count(c).alias(f"nn{i}"))
        distinct.append(F.count_distinct(c).alias(f"dc{i}"))
        if isinstance(dtype, _FLOATING):
            stats.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
            value = F.when(~F.isnan(c), c.cast("double"))
        else:
            stats.append(F.lit(None).cast("long").alias(f"nan{i}"))
            value = c.cast("double") if isinstance(dtype, _NUMERIC) else F.lit(None).cast("double")
        spread = stddev_whole(c) if isinstance(dtype, _WHOLE_NUMBERS) else F.stddev_samp(value)
        stats += [
            F.avg(value).alias(f"mean{i}"),
            spread.alias(f"sd{i}"),
            F.min(value).alias(f"min{i}"),
            F.max(value).alias(f"max{i}"),
        ]
    per_column_stats = df.agg(*stats).select(
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"nn{i}").alias("non_null"),
                        F.col(f"nan{i}").alias("nan_count"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"),
                        F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"),
                    )
                    for i, name in enumerate(columns)
                ]
            )
        ),
    )
    per_column_distinct = None
    for start in range(0, len(columns), distinct_batch):
        batch = list(enumerate(columns))[start:start + distinct_batch]
        part = df.agg(*distinct[start:start + distinct_batch]).select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("column_name"),
                            F.col(f"dc{i}").alias("values"),
                        )
                        for i, name in batch
                    ]
                )
            )
        )
        per_column_distinct = part if per_column_distinct is None else per_column_distinct.unionByName(part)
    joined = per_column_stats.join(per_column_distinct, "column_name")
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "non_null",
        (F.col("rows") - F.col("non_null")).alias("null_count"),
        "nan_count",
        (F.col("values") + (F.col("non_null") < F.col("rows")).cast("long")).alias("distinct_count"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """(column, count) per distinct value, NULL being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """(rank, value, count): most common first, ties by value with NULL last.

    The distinct values are ranked with a distributed sort, so a column with very many
    distinct values is never numbered in one task.
    """
    counts = value_counts(df, column)
    return rank_all(counts, [F.col("count").desc(), F.col(column).asc_nulls_last()])


def crosstab_long(df: DataFrame, row: str, col: str, count_col: str = "count") -> DataFrame:
    """Zero-filled contingency table of `row` against `col`, in long form.

    One row for every pair of an observed `row` value and an observed `col` value,
    NULL being a value on each side, with the number of rows holding the pair (0 when
    none does). Pairs are counted first; the zeros come from giving every `row` value all
    `col` values, which a scalar subquery gathers from the counts, and adding both up.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_col))
    values = counts.agg(F.collect_set(F.struct(col)).alias("values")).scalar()
    zeros = counts.select(row).distinct().select(row, F.inline(values)).withColumn(count_col, F.lit(0).cast("long"))
    return counts.unionByName(zeros).groupBy(row, col).agg(F.sum(count_col).alias(count_col))


def preview(df: DataFrame, order: Sequence[Column], n: int = 10, width: int = 20, keep: int = 17) -> DataFrame:
    """The first n rows under `order`, text cells longer than `width` shortened for display."""
    first = df.orderBy(*order).limit(n)
    cols = [
        shorten(F.col(f.name), width, keep).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return first.select(*cols)


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """(column_name, rows, distinct_values): exact row count and a HyperLogLog++ estimate
    of distinct non-NULL values per column (NaN counts as one value).

    Each non-NULL value is reduced to a 64-bit hash tagged with its column, and one
    grouped sketch runs over the (column, hash) pairs. Sketches merge across tasks, so
    only one small buffer per column and task is shuffled, and the sketch's buffer
    layout is generated once, not once per column.
    """
    columns = list(columns or df.columns)
    tagged = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"),
                )
                for c in columns
            ]
        )
    )
    pairs = df.select(tagged.alias("p")).select("p.column_name", "p.h")
    sketches = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("h", rsd).alias("distinct_values")
    )
    return sketches.select("column_name", "rows", "distinct_values")
