"""A table's profile, kept current as its files arrive.

Every file is read once, when it arrives, and leaves a summary: counts and small sketches of
the distinct values and their order. Summaries add up, so the profile of everything so far
comes from them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Distinct counts are off by about 1.6%, ranks of quantiles by about 0.3%.
_DISTINCT_BITS, _ORDER_SIZE = 12, 1000
SUMMARY = "file string, column_name string, rows bigint, nulls bigint, distinct binary, ordered binary"


def summarise(rows: DataFrame, file: str) -> DataFrame:
    """One row per file and column, as described by SUMMARY; the column `file` names each row's file.

    Only whole numbers have an order sketch.
    """
    aggregates, fields = [], [f for f in rows.schema.fields if f.name != file]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        # The sketches take numbers and texts; a text says as much as the value it was made from.
        whole = isinstance(f.dataType, IntegralType)
        aggregates += [F.count(c).alias(f"n{i}"), F.hll_sketch_agg(c.cast("bigint") if whole else c.cast("string"), F.lit(_DISTINCT_BITS)).alias(f"d{i}")]
        aggregates.append((F.kll_sketch_agg_bigint(c.cast("bigint"), F.lit(_ORDER_SIZE)) if whole else F.lit(None).cast("binary")).alias(f"o{i}"))
    columns = [F.struct(
        F.lit(f.name).alias("column_name"), (F.col("rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"d{i}").alias("distinct"), F.col(f"o{i}").alias("ordered"),
    ) for i, f in enumerate(fields)]
    return rows.groupBy(F.col(file).cast("string").alias("file")).agg(F.count("*").alias("rows"), *aggregates).select(
        "file", "rows", F.inline(F.array(*columns))).select("file", "column_name", "rows", "nulls", "distinct", "ordered")


def profiles(summaries: DataFrame) -> DataFrame:
    """(file, column_name, rows, null_count, distinct_count, median): the profile as it stood after
    each file, in the order of their names, of all rows up to then."""
    so_far = Window.partitionBy("column_name").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        "file", "column_name", F.sum("rows").over(so_far).alias("rows"), F.sum("nulls").over(so_far).alias("null_count"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"), F.kll_merge_agg_bigint("ordered").over(so_far).alias("ordered"))
    return merged.select(
        "file", "column_name", "rows", "null_count", F.hll_sketch_estimate("distinct").alias("distinct_count"),
        F.when(F.kll_sketch_get_n_bigint("ordered") > 0, F.kll_sketch_get_quantile_bigint("ordered", F.lit(0.5)).cast("double")).alias("median"))
