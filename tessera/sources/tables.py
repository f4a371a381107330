"""Declared schemas of the datasets and a reader that applies them.

Every dataset is read with a fixed, declared, positional schema: nothing is inferred.
Parquet columns are matched by position and converted with ``try_cast``, so a value
that does not fit its declared type becomes NULL instead of failing the job. When the
stored type already equals the declared one the cast is removed by the optimizer, and
filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.session import table_path

def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _I, _F, _D = StringType(), LongType(), IntegerType(), FloatType(), DateType()

# Carrier safety file: name, seat-km per week, then incidents, fatal accidents and
# deaths for 1985-1999 and for 2000-2014.
AIRLINE_SAFETY = _schema(
    ("aerolinea", _S), ("km_semanal", _L),
    ("incidentes_85_99", _I), ("fatales_85_99", _I), ("muertes_85_99", _I),
    ("incidentes_00_14", _I), ("fatales_00_14", _I), ("muertes_00_14", _I),
)
BANDS = _schema(
    ("id", _L), ("name", _S), ("country", _S), ("status", _S), ("formed_in", _I),
    ("genre", _S), ("theme", _S), ("active", _S),
)
ALBUMS = _schema(("id", _L), ("band", _L), ("title", _S), ("year", _I))
BAND_REVIEWS = _schema(("id", _L), ("album", _L), ("title", _S), ("score", _F), ("content", _S))
MOVIES = _schema(("id", _L), ("title", _S), ("release_date", _D))
MOVIE_RATINGS = _schema(
    ("id", _L), ("user_id", _L), ("movie_id", _L), ("rating", _I),
    ("released_at", TimestampNTZType()),
)
MOVIE_USERS = _schema(("id", _L), ("age", _I), ("gender", _S), ("occupation", _S), ("zip_code", _S))
OCCUPATIONS = _schema(("id", _L), ("name", _S))
TITLE_LINES = _schema(("line_id", _L), ("line", _S))
# The exported title file: id, title and release date, tab-separated, no header.
TITLE_FILE = _schema(("id", _L), ("title", _S), ("release_date", _D))

DECLARED = {
    "airline_safety": AIRLINE_SAFETY,
    "bands": BANDS,
    "albums": ALBUMS,
    "band_reviews": BAND_REVIEWS,
    "movies": MOVIES,
    "movie_ratings": MOVIE_RATINGS,
    "movie_users": MOVIE_USERS,
    "occupations": OCCUPATIONS,
    "title_lines": TITLE_LINES,
}


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and convert the columns of `df` by position to `schema`.

    A value that does not convert becomes NULL. Extra trailing columns are dropped;
    missing ones are an error.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    cols = []
    for source, field in zip(df.columns, schema.fields):
        c = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset and lay the declared schema over it by position."""
    return apply_schema(spark.read.parquet(path), schema)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset `name` from `data_dir` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), DECLARED[name])
