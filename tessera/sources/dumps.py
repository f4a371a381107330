"""MySQL dump files: written from tables and landed as tables, without a MySQL server.

A dump is text made of statements that each end with a semicolon and a line break. Inside
quoted text, dumps write line breaks as \\n, so that pair of characters is always a border and
Spark can cut a dump of any size into pieces that tasks parse side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tessera.session import fresh_folder
from tessera.sources.delimited import IMPORT_TEXT_CSV, TextFormat
from tessera.sources.jdbc import land, new_landing

BORDER = ";\n"
ROWS_PER_INSERT = 1000
# What MySQL writes after a backslash, and the character it stands for. Any other character
# stands for itself.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
_NAME = r"`((?:[^`]|``)+)`"
_CREATE = re.compile(rf"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_NAME}\s*\((.*)\)", re.S | re.I)
_COLUMN = re.compile(rf"^\s*{_NAME}\s+(\w+)\s*(?:\(([^)]*)\))?\s*(unsigned)?", re.M | re.I)
_INSERT = re.compile(rf"(?:INSERT|REPLACE)\s+(?:IGNORE\s+)?INTO\s+{_NAME}\s*(?:\(([^)]*)\)\s*)?VALUES\s*", re.I)
_COMMENTS = re.compile(r"(?:\s+|--[^\n]*(?:\n|$)|#[^\n]*(?:\n|$)|/\*.*?\*/;?)*", re.S)
# A quoted text, a bare value, or a quote that nothing closes.
_VALUE = re.compile(r"(?:_\w+\s+)?'([^'\\]*(?:(?:\\.|'')[^'\\]*)*)'|([^\s'(),]+)|(')", re.S)
_ESCAPED = re.compile(r"\\(.)|''", re.S)
_TYPES = {
    "tinyint": "int", "smallint": "int", "mediumint": "int", "int": "int", "integer": "int", "year": "int", "bigint": "bigint",
    "float": "float", "double": "double", "real": "double", "date": "date", "datetime": "timestamp_ntz", "timestamp": "timestamp_ntz",
}


def _sql_type(kind: str, size: str | None, unsigned: str | None) -> str:
    kind = kind.lower()
    if kind in ("decimal", "numeric"):
        return f"decimal({size or '10,0'})"
    if unsigned and kind in ("int", "integer", "bigint"):
        return "decimal(20,0)" if kind == "bigint" else "bigint"
    return _TYPES.get(kind, "string")


def _statements(spark: SparkSession, dump: str) -> DataFrame:
    return spark.read.option("lineSep", BORDER).text(dump)


def dump_schemas(spark: SparkSession, dump: str) -> dict[str, StructType]:
    """Columns and types of every table that a dump creates."""
    found = {}
    for (statement,) in _statements(spark, dump).where(F.col("value").rlike("(?i)create\\s+table")).collect():
        if made := _CREATE.match(statement, _COMMENTS.match(statement).end()):
            columns = [f"`{name}` {_sql_type(*kind)}" for name, *kind in _COLUMN.findall(made[2])]
            found[made[1].replace("``", "`")] = StructType.fromDDL(", ".join(columns))
    return found


def _unescape(text: str) -> str:
    if "\\" not in text and "''" not in text:
        return text
    return _ESCAPED.sub(lambda m: ESCAPES.get(m[1], m[1]) if m[1] else "'", text)


def parse_insert(statement: str, schemas: dict[str, StructType]) -> tuple[str, list[list[str | None]]] | None:
    """The table and the rows of an INSERT, values as text in the order of the table's columns.

    Other statements give None.
    """
    head = _INSERT.match(statement, _COMMENTS.match(statement).end())
    if not head:
        return None
    table = head[1].replace("``", "`")
    names = schemas[table].names
    given = [n.replace("``", "`") for n in re.findall(_NAME, head[2])] if head[2] else names
    values = []
    for text, bare, unclosed in _VALUE.findall(statement, head.end()):
        if unclosed:
            raise ValueError(f"a text in table {table} isn't closed where its statement ends")
        values.append(None if bare.upper() == "NULL" else bare or _unescape(text))
    if len(values) % len(given):
        raise ValueError(f"{len(values)} values for rows of {len(given)} columns in table {table}")
    places = [given.index(n) if n in given else None for n in names]
    rows = (values[i:i + len(given)] for i in range(0, len(values), len(given)))
    return table, [[None if p is None else row[p] for p in places] for row in rows]


def _typed(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return value
    # Dates of zeros, which MySQL allows, become NULL.
    return value.try_cast(field.dataType) if isinstance(field.dataType, (DateType, TimestampNTZType)) else value.cast(field.dataType)


def land_dump(spark: SparkSession, dump: str, warehouse: str, fmt: TextFormat = IMPORT_TEXT_CSV) -> tuple[str, dict[str, StructType]]:
    """Land every table of a dump in its own folder below a new run folder.

    Tables, columns and types are the dump's own; a table without rows gets an empty landing.
    The dump is parsed once. Returns the run folder and the schema of each table.
    """
    schemas = dump_schemas(spark, dump)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for statement in batch.column("value"):
                if found := parse_insert(statement.as_py(), schemas):
                    table, rows = found
                    yield pa.RecordBatch.from_arrays([pa.array([table] * len(rows)), pa.array(rows, pa.list_(pa.string()))], names=["table", "row"])

    parsed = fresh_folder(spark, "dump-rows")
    _statements(spark, dump).mapInArrow(parse, "table string, row array<string>").write.partitionBy("table").parquet(parsed)
    rows, run = spark.read.schema("row array<string>, table string").parquet(parsed), new_landing(warehouse)
    for table, schema in schemas.items():
        columns = [_typed(F.col("row")[i], f).alias(f.name) for i, f in enumerate(schema.fields)]
        land(rows.where(F.col("table") == table).select(columns), os.path.join(run, table), fmt)
    return run, schemas


def _literal(field: StructField) -> Column:
    """A value as it stands in an INSERT; missing dates are dates of zeros."""
    column, quoted = F.col("`" + field.name.replace("`", "``") + "`"), lambda c: F.concat(F.lit("'"), c, F.lit("'"))
    if isinstance(field.dataType, StringType):
        text = F.replace(column, F.lit("\\"), F.lit("\\\\"))
        for letter, char in {"'": "'", **ESCAPES}.items():
            text = F.replace(text, F.lit(char), F.lit("\\" + letter))
        return F.coalesce(quoted(text), F.lit("NULL"))
    if isinstance(field.dataType, DateType):
        return quoted(F.coalesce(column.cast("string"), F.lit("0000-00-00")))
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return quoted(F.coalesce(F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("0000-00-00 00:00:00")))
    return F.coalesce(column.cast("string"), F.lit("NULL"))


def _mysql_type(field: StructField) -> str:
    kind = field.dataType.simpleString()
    return {"string": "longtext", "timestamp": "datetime(6)", "timestamp_ntz": "datetime(6)", "boolean": "tinyint(1)"}.get(kind, kind)


def write_dump(tables: dict[str, DataFrame], folder: str, rows_per_insert: int = ROWS_PER_INSERT) -> None:
    """Write tables as a dump: text files that MySQL, given them in order of their names, can load."""
    name = lambda n: "`" + n.replace("`", "``") + "`"
    for number, (table, rows) in enumerate(tables.items()):
        columns = ",\n".join(f"  {name(f.name)} {_mysql_type(f)}" for f in rows.schema.fields)
        create = f"DROP TABLE IF EXISTS {name(table)};\nCREATE TABLE {name(table)} (\n{columns}\n) DEFAULT CHARSET=utf8mb4;"
        start = f"INSERT INTO {name(table)} VALUES "

        def insert(batches: Iterator[pa.RecordBatch], start: str = start) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = batch.column("value").to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([start + ",".join(lines[i:i + rows_per_insert]) + ";" for i in range(0, len(lines), rows_per_insert)], pa.string())], names=["value"])

        path = os.path.join(folder, f"{number:04d}")
        rows.sparkSession.createDataFrame([(create,)], "value string").coalesce(1).write.text(f"{path}-0-table")
        values = F.concat(F.lit("("), F.concat_ws(",", *map(_literal, rows.schema.fields)), F.lit(")"))
        rows.select(values.alias("value")).mapInArrow(insert, "value string").write.text(f"{path}-1-rows")
