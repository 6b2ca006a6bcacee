"""Readers for exports delivered as CSV files instead of parquet.

Two layouts arrive as CSV. The star-schema tables have one header row whose
names are not relied on: columns are taken by position, in the declared order,
as the exports are produced. The wide order-line file is read by header name
(its headers are free text such as ``Days for shipping (real)``), in a single
byte encoding by default, and keeps only the declared columns.

Values are read as text and cast by name with ANSI rules, so a value that does
not fit its declared type fails the read instead of being stored as text.
Quoted texts may hold line breaks, so each file is read by one task and large
exports should arrive as several files. ``line_breaks=False`` lets Spark split a
large file over many tasks, for exports known to hold one record per line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplylens.sources.schemas import SCHEMAS, STAR_TABLES

# Texts pandas reads as missing by default; the order-line file was analysed
# with pandas, so these become NULL there.
PANDAS_MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Order-line headers whose snake-case form differs from the declared column.
ORDER_LINE_HEADERS = {
    "type": "payment_type",
    "order_date_dateorders": "order_date_text",
    "shipping_date_dateorders": "shipping_date_text",
}

# Single-byte encoding of the published order-line file.
ORDER_LINE_ENCODING = "ISO-8859-1"


class CsvLayoutError(ValueError):
    """A CSV file does not have the columns its table declares."""


def _text_reader(spark: SparkSession, encoding: str, line_breaks: bool):
    return (
        spark.read.option("header", "true")
        .option("multiLine", str(line_breaks).lower())
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
    )


def _typed(text: Column, dtype, missing: tuple[str, ...]) -> Column:
    """A text column with the missing tokens as NULL, cast to ``dtype`` (ANSI)."""
    value = F.when(~text.isin(*missing), text) if missing else text
    return value.cast(dtype)


def read_star_csv(
    spark: SparkSession,
    path: str,
    table: str,
    encoding: str = "UTF-8",
    load_time: Column | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read one star-table CSV export into its declared schema, by column position.

    A file with more columns than declared is rejected. Exports made before
    load times were recorded lack the trailing ``loaded_at`` column; it is then
    filled with ``load_time`` (default: the time of the read), so each row
    counts as one export loaded at that moment. Empty fields are NULL.
    """
    if table not in STAR_TABLES:
        raise ValueError(f"{table} is not a star-schema table")
    schema: StructType = SCHEMAS[table]
    raw = _text_reader(spark, encoding, line_breaks).csv(path)
    declared = schema.names
    n = len(raw.columns)
    missing_tail = declared[n:]
    if n > len(declared) or any(c != "loaded_at" for c in missing_tail):
        raise CsvLayoutError(
            f"{path}: {n} columns where {table} declares {len(declared)} ({', '.join(declared)})"
        )
    cols = [
        _typed(F.col(f"`{src}`"), field.dataType, ("",)).alias(field.name)
        for src, field in zip(raw.columns, schema.fields)
    ]
    if missing_tail:
        stamp = load_time if load_time is not None else F.current_timestamp()
        cols.append(stamp.cast(schema["loaded_at"].dataType).alias("loaded_at"))
    return raw.select(*cols)


def header_to_column(header: str) -> str:
    """Declared column name of an order-line header: snake case, with a few renames."""
    snake = re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")
    return ORDER_LINE_HEADERS.get(snake, snake)


def read_order_lines_csv(
    spark: SparkSession,
    path: str,
    encoding: str = ORDER_LINE_ENCODING,
    missing: tuple[str, ...] = PANDAS_MISSING,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the wide order-line CSV by header name into the declared order-line schema.

    Headers are matched after ``header_to_column``; columns that are not
    declared (passwords, images, descriptions, ...) are not read at all, and a
    declared column missing from the file is an error. Texts in ``missing``
    become NULL in every column.
    """
    raw = _text_reader(spark, encoding, line_breaks).csv(path)
    by_name = {header_to_column(h): h for h in raw.columns}
    schema: StructType = SCHEMAS["order_lines"]
    absent = [f.name for f in schema.fields if f.name not in by_name]
    if absent:
        raise CsvLayoutError(f"{path}: no column for {', '.join(absent)}")
    return raw.select(
        *[
            _typed(F.col(f"`{by_name[f.name]}`"), f.dataType, missing).alias(f.name)
            for f in schema.fields
        ]
    )
