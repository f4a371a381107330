"""Put every document beside the one with the next lower id, moving each text only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import land


# Documents whose neighbours are found together.
NEAR = 1024
_SIZE_BYTES = 8


def pack(texts: pa.Array) -> pa.Array:
    """Compressed texts, for rows that have to cross the network."""
    codec = pa.Codec("zstd")
    raw = (t.encode() for t in texts.fill_null("").to_pylist())
    return pa.array([len(t).to_bytes(_SIZE_BYTES, "little") + codec.compress(t, asbytes=True) for t in raw], pa.binary())


def unpack(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn columns of packed texts back into texts; NULL stays NULL."""
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in columns else f for f in df.schema])

    def text(codec: pa.Codec, packed: bytes | None) -> str | None:
        if packed is None:
            return None
        return codec.decompress(packed[_SIZE_BYTES:], int.from_bytes(packed[:_SIZE_BYTES], "little"), asbytes=True).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            # A few rows at a time, since texts may be long.
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text(codec, p) for p in part.column(f.name).to_pylist()], pa.string()) if f.name in columns else part.column(f.name) for f in schema],
                    names=schema.names)

    return df.mapInArrow(run, schema)


def range_starts(docs: DataFrame) -> np.ndarray:
    """Ids that cut the documents into ranges of at most NEAR rows, but for repeated ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-n % NEAR, batch.num_rows, NEAR)))
            n += batch.num_rows

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return np.unique(ids.mapInArrow(run, "doc_id long").toArrow()["doc_id"].to_numpy())


def place(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of ids, each range with the first document of the one below.

    The first of all also follows the last. So neighbours meet after a single shuffle of the
    texts. Ranges are cut by row counts, so outlying or clustered ids do no harm.
    """
    starts = docs.sparkSession.sparkContext.broadcast(range_starts(docs))

    @F.pandas_udf("long")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts.value, ids.to_numpy(), side="right"))

    docs = docs.withColumn("part", F.when(F.col("doc_id").isNotNull(), part(F.coalesce("doc_id", F.lit(0))))).withColumn("border", F.lit(False))
    tops = docs.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("part")
    above = F.coalesce(F.lead("part").over(order), F.min("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    # Written first, so Spark knows its size and reads the texts without a shuffle if it can.
    tops = land(tops.select("doc_id", above.alias("to")), "tops")
    borders = docs.join(tops, "doc_id").withColumn("part", F.col("to")).withColumn("border", F.lit(True)).select(docs.columns)
    return docs.unionByName(borders)


def with_next(placed: DataFrame, carried: list[str]) -> DataFrame:
    """Add `next`, the carried columns of the document with the next lower id."""
    down = Window.partitionBy("part").orderBy("border", F.desc("doc_id"))
    return placed.withColumn("next", F.lead(F.struct(*carried)).over(down)).where(~F.col("border")).drop("part", "border")
