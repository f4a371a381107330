"""Set aside rows that refer to missing rows, so that all references among the rest hold."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import join_splitting_hot_keys

KEPT, _CAUSE = "_kept", "_cause_"


@dataclass(frozen=True)
class Reference:
    """`table`.`column` names a row of `target` by its `key`; values match after `form`."""

    table: str
    column: str
    target: str
    key: str = "id"
    form: Callable[[Column], Column] = lambda c: c


def read_checked(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of a table that `set_dangling_aside` has written; `_kept` is false for those set aside."""
    return spark.read.parquet(os.path.join(folder, table)).withColumn(KEPT, F.col(KEPT).cast("boolean"))


def set_dangling_aside(tables: Mapping[str, DataFrame], references: Sequence[Reference], folder: str, row_id: str = "id") -> DataFrame:
    """(table_name, id, column_name, reference, cause) for every reference that fails.

    A row is set aside if a non-NULL reference of it leads to no row ('missing') or only to rows
    that are set aside themselves ('set aside'). Each table is written to its own subfolder of
    `folder`, with the kept rows in `_kept=true` and the others in `_kept=false`; repeated rows
    all stay. References must not form a circle.
    """
    report = []
    targets = {name: {r.target for r in references if r.table == name} for name in tables}
    for name in TopologicalSorter(targets).static_order():
        rows, own = tables[name], [r for r in references if r.table == name]
        for i, r in enumerate(own):
            there = read_checked(rows.sparkSession, folder, r.target).select(r.form(F.col(r.key)).alias("_key"), KEPT)
            known = there.where("_key IS NOT NULL").groupBy("_key").agg(F.max(KEPT).alias("_found"))
            rows = join_splitting_hot_keys(rows.withColumn("_key", r.form(F.col(r.column))), known, "_key", "left")
            cause = F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), "missing").when(~F.col("_found"), "set aside")
            rows = rows.withColumn(f"{_CAUSE}{i}", cause).drop("_key", "_found")
        causes = [F.col(f"{_CAUSE}{i}") for i in range(len(own))]
        rows.withColumn(KEPT, F.coalesce(*causes, F.lit(None)).isNull()).write.partitionBy(KEPT).parquet(os.path.join(folder, name))
        written = read_checked(rows.sparkSession, folder, name)
        report += [written.where(~F.col(KEPT) & cause.isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(row_id).alias("id"), F.lit(r.column).alias("column_name"),
            F.col(r.column).cast("string").alias("reference"), cause.alias("cause")) for r, cause in zip(own, causes)]
    return reduce(DataFrame.unionByName, report).distinct()
