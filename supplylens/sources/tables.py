"""Typed readers for the raw exports.

Each export is one parquet dataset named ``<table>.parquet`` under a root
folder. Tables are read by column name with their declared schema, so a file
that lacks a declared column, or stores one with a type that does not fit, is
rejected before any row is read.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from supplylens.sources.schemas import RAW_TABLES, SCHEMAS

# Stored types that hold the same values as a declared type, besides the type itself.
_WIDENS = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns."""


def table_path(root: str, name: str) -> str:
    """Location of one export below a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export with its declared schema.

    The stored columns and types are compared with it once for each state of the files, because an
    export can be replaced at any time; the data is then scanned lazily with the declared types, so
    Spark pushes filters and prunes columns as usual.
    """
    path = table_path(root, name)
    _check_columns(spark, path, name, _files(spark, path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _files(spark: SparkSession, path: str) -> str:
    """Names, sizes and change times of ``path`` and the files in it, as one text."""
    jvm = spark.sparkContext._jvm
    found = []
    for pattern in (path, f"{path}/*"):
        place = jvm.org.apache.hadoop.fs.Path(pattern)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
        found.append(jvm.org.apache.commons.lang3.ArrayUtils.toString(files))
    return re.sub(r"access_time=\d+", "", "".join(found))


@lru_cache(maxsize=256)
def _check_columns(spark: SparkSession, path: str, name: str, files: str) -> None:
    """Raise SchemaMismatch if the files at ``path`` don't fit the table's declared columns."""
    schema = SCHEMAS[name]
    stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
    missing = [c for c in schema.names if c not in stored]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing} in {path}")
    wrong = [
        f"{f.name} is {stored[f.name]}, not {f.dataType.simpleString()}"
        for f in schema
        if not _fits(stored[f.name], f.dataType.simpleString())
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: {'; '.join(wrong)} in {path}")


def _fits(stored: str, declared: str) -> bool:
    """Whether every value of the stored type is one of the declared type."""
    if stored.startswith("decimal") and declared.startswith("decimal"):
        (p, s), (q, t) = (map(int, x[8:-1].split(",")) for x in (stored, declared))
        return s <= t and p - s <= q - t
    return stored == declared or stored in _WIDENS.get(declared, ())


def load_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Lazy frames for several exports, keyed by table name."""
    return {name: read_table(spark, root, name) for name in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose frames as temporary views so SQL users can query them by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
