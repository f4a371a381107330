"""A keyed result table maintained by upserts from a stream.

Each micro-batch of changed rows is appended with its batch id; the table's current
content is, for every key, the row of the highest batch id. A micro-batch replayed
after a failure writes the same rows again under the same id, so replays change
nothing. Plain Parquet files suffice: no table format is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "_batch"


def upsert_batch(changed: DataFrame, target: str, batch_id: int) -> None:
    """Record the changed rows of micro-batch `batch_id` in the table at `target`."""
    changed.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(target)


def read_current(spark: SparkSession, target: str, key: Sequence[str], schema: str) -> DataFrame:
    """The current rows of the keyed table: per key, the row of the latest batch.

    `schema` names the table's columns; before the first batch the table is empty.
    """
    try:
        log = spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], f"{schema}, {EPOCH} bigint")
    values = [c for c in log.columns if c not in (*key, EPOCH)]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
