"""Delimited text: one format description drives both the writer and the reader.

A wrong delimiter or quote setting silently turns every row into NULLs, so the same
`TextFormat` is passed to the writer, to the reader and to the catalog DDL.

Parsing lines already held in a DataFrame (for example an exported file landed as a
table of lines) is done with Column expressions: split at the separator, check each
field against its declared type, and keep a well-formed flag. Unlike the CSV reader's
``DROPMALFORMED`` mode, the flag does not depend on which columns a later step reads.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Anchored at the very end: "$" would also match before a final line terminator.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A Unicode noncharacter, reserved for uses like this one.
NO_TEXT = "\uffff"


@dataclass(frozen=True)
class TextFormat:
    """How a delimited text dataset is laid out."""

    sep: str = ","
    header: bool = False
    quote: str | None = '"'
    line_sep: str | None = None
    timestamp_ntz_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    date_format: str = "yyyy-MM-dd"
    encoding: str = "UTF-8"
    multi_line: bool = False
    extra: dict = field(default_factory=dict)

    def options(self, writing: bool = False) -> dict[str, str]:
        """Options for Spark's reader and catalog tables, or for its writer."""
        opts = {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "timestampNTZFormat": self.timestamp_ntz_format,
            "dateFormat": self.date_format,
            "encoding": self.encoding,
            "multiLine": str(self.multi_line).lower(),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE",
            # NULL is an empty field in the file and an empty text is "". The reader tells
            # them apart as long as it names NULL by something no text holds.
            "nullValue": "" if writing else NO_TEXT,
        }
        # An empty quote character turns quoting off altogether.
        opts["quote"] = self.quote if self.quote is not None else ""
        if self.line_sep is not None:
            opts["lineSep"] = self.line_sep
        opts.update(self.extra)
        return opts


# Headerless comma-separated text with quoting where needed: the layout of an import of
# numeric and timestamp columns.
IMPORT_CSV = TextFormat(sep=",")
# Text fields may hold line breaks: quotes are doubled and records end in a line feed only.
# Such a file is read by one task, so datasets are as parallel as they have files.
_ANY_TEXT = {"multi_line": True, "line_sep": "\n", "extra": {"escape": '"'}}
# The layout of an import of tables with text columns.
IMPORT_TEXT_CSV = TextFormat(sep=",", **_ANY_TEXT)
IMPORT_TEXT_TSV = TextFormat(sep="\t", **_ANY_TEXT)
HEADER_CSV = TextFormat(sep=",", header=True, **_ANY_TEXT)
# Headerless, unquoted comma-separated records separated by a bare carriage return.
CR_RECORDS = TextFormat(sep=",", quote=None, line_sep="\r")


# Rows in a file that only one task can read, because its texts may hold line breaks.
_FILE_ROWS = 1 << 17


def write_delimited(df: DataFrame, path: str, fmt: TextFormat = IMPORT_CSV) -> None:
    """Write `df` as delimited part files plus a success marker into a new folder `path`.

    An unquoted format cannot hold a text with its separators; such a text is an error.
    """
    if fmt.quote is None:
        broken = "[" + re.escape(fmt.sep + (fmt.line_sep or "\r\n")) + "]"
        message = F.lit("a text holds a separator, which an unquoted file cannot keep")
        df = df.select([
            F.when(F.col(f.name).rlike(broken), F.raise_error(message)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ])
    options = fmt.options(writing=True)
    if len(df.columns) == 1:
        # A lone empty field would be a blank line, which readers skip.
        options["nullValue"] = NO_TEXT
    if fmt.multi_line:
        options["maxRecordsPerFile"] = str(_FILE_ROWS)
    df.write.mode("errorifexists").options(**options).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, fmt: TextFormat = IMPORT_CSV) -> DataFrame:
    """Read delimited text by position with a declared schema; unparseable fields become NULL."""
    return spark.read.schema(schema).options(**fmt.options()).csv(path)


def _field_ok(value: Column, dtype) -> Column:
    """True when a raw text field is empty or parses exactly as `dtype`."""
    if isinstance(dtype, (LongType, IntegerType)):
        return value.rlike(_INTEGER) & value.try_cast(dtype).isNotNull()
    if isinstance(dtype, DateType):
        return (value == "") | (value.rlike(_DATE) & value.try_cast(dtype).isNotNull())
    if isinstance(dtype, TimestampNTZType):
        return (value == "") | value.try_cast(dtype).isNotNull()
    return F.lit(True)


def _field_value(value: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.when(value != "", value)
    return F.when(value != "", value.try_cast(dtype))


def split_lines(lines: DataFrame, line_col: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Split each line at every `sep` and check it against `schema`.

    Adds the typed fields and two flags: `empty` (the line is '') and `well_formed`
    (exactly as many fields as the schema, each parsing as its type; an empty field
    is NULL). Fields are taken verbatim, with no trimming and no quote handling.
    """
    parts = F.split(F.col(line_col), "\\" + sep if sep in r".^$*+?()[]{}|\/" else sep, -1)
    n = len(schema.fields)
    checks = [F.size(parts) == n]
    typed = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        checks.append(F.coalesce(_field_ok(raw, f.dataType), F.lit(False)))
        typed.append(_field_value(raw, f.dataType).alias(f.name))
    well = checks[0]
    for c in checks[1:]:
        well = well & c
    empty = F.col(line_col) == ""
    return lines.select(
        "*", *typed, empty.alias("empty"), (~empty & well).alias("well_formed")
    )


def parse_lines(
    lines: DataFrame, line_col: str, schema: StructType, keep: tuple[str, ...] = (), sep: str = "\t"
) -> DataFrame:
    """Typed rows of the well-formed lines; malformed and empty lines are dropped."""
    checked = split_lines(lines, line_col, schema, sep)
    return checked.where("well_formed").select(*keep, *[f.name for f in schema.fields])


def malformed_lines(
    lines: DataFrame, line_col: str, schema: StructType, keep: tuple[str, ...] = (), sep: str = "\t"
) -> DataFrame:
    """The non-empty lines that are not well formed, as given."""
    checked = split_lines(lines, line_col, schema, sep)
    return checked.where(~F.col("empty") & ~F.col("well_formed")).select(*keep, line_col)


def stage_text(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a text dataset to a new folder line by line, and return the copy's lines.

    Lines are preserved (empty lines, tabs and non-ASCII text included); file names and
    byte layout are the writer's.
    """
    spark.read.text(source).write.mode("errorifexists").text(target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, order_col: str, line_col: str, target: str) -> None:
    """Write `line_col` as a text folder, in `order_col` order across the part files."""
    lines.orderBy(order_col).select(line_col).write.mode("errorifexists").text(target)
