"""Load audits: shapes, row counts, repeated keys, orphan ids and null profiles.

Files enforce no key and no reference, so these checks make repeated keys,
dangling ids and empty columns visible before reports silently absorb them.
Each audit scans a table once and aggregates; results are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, rows) for each table; every row counts, repeats included."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
         for name, df in tables.items()]
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, rows, columns, column_names) with names in the table's own order."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("tbl"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias(
                    "column_names"
                ),
            )
            for name, df in tables.items()
        ]
    )


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(tbl, key_value, copies) for every non-null key held by two or more rows."""
    return _union_all(
        [
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("tbl"), "key_value", "copies")
            for name, (df, key) in tables.items()
        ]
    )


def orphans(
    ref: str, referencing: DataFrame, column: str, master: DataFrame, master_key: str
) -> DataFrame:
    """(ref, id, rows) for non-null ids of ``column`` missing from the master keys.

    The referencing side is counted per id first, so only one row per id meets
    the anti join, whatever the skew of the fact table.
    """
    per_id = (
        referencing.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = master.select(F.col(master_key).alias("id")).where(F.col("id").isNotNull()).distinct()
    return per_id.join(keys, "id", "left_anti").select(
        F.lit(ref).alias("ref"), F.col("id").cast("long").alias("id"), "rows"
    )


def orphan_references(
    checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Union of ``orphans`` over (ref, table, column, master, master key) checks."""
    return _union_all([orphans(*c) for c in checks])


def _ident(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """A string literal for Spark SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, col, rows, filled, control_total) for every column of every table.

    The total is the sum of a number column, the characters of a text column and the days since
    1970-01-01 of a date column; NULL for timestamps and where no value is filled. Comparing the totals
    of a load with those of its source shows values that were lost, cut or moved to another column.
    Each table is read once.
    """
    frames = []
    for name, df in tables.items():
        aggs, rows = ["count(1) AS _rows"], []
        for i, field in enumerate(df.schema.fields):
            column, kind = _ident(field.name), field.dataType
            size = {"string": f"char_length({column})", "date": f"unix_date({column})"}.get(kind.simpleString(), column)
            total = f"CAST(sum({size}) AS DOUBLE)" if isinstance(kind, (NumericType, StringType, DateType)) else "NULL"
            aggs += [f"count({column}) AS n{i}", f"CAST({total} AS DOUBLE) AS t{i}"]
            rows.append(f"named_struct('col', {_text(field.name)}, 'rows', _rows, 'filled', n{i}, 'control_total', t{i})")
        totals = df.selectExpr(*aggs).selectExpr(f"{_text(name)} AS tbl", f"inline(array({', '.join(rows)}))")
        frames.append(totals)
    return _union_all(frames)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, col, rows, nulls, blanks, filled_pct) for every column of every table.

    Blank means a non-null text that is empty or only white space. One
    aggregation per table computes every column's counts in a single scan; the
    wide row is then unpivoted into one row per column. Both steps are given
    to Spark as SQL expression text, one call each, so that building the plan
    for a wide table costs a few calls to the JVM rather than several per
    column.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = ["count(1) AS _rows"]
        for i, field in enumerate(fields):
            c = _ident(field.name)
            aggs.append(f"count_if({c} IS NULL) AS n{i}")
            if isinstance(field.dataType, StringType):
                aggs.append(f"count_if({c} IS NOT NULL AND regexp_like({c}, '^\\\\s*$')) AS b{i}")
            else:
                aggs.append(f"CAST(0 AS BIGINT) AS b{i}")
        structs = ", ".join(
            f"named_struct('col', {_text(field.name)}, 'nulls', n{i}, 'blanks', b{i})"
            for i, field in enumerate(fields)
        )
        profile = df.selectExpr(*aggs).selectExpr(
            f"{_text(name)} AS tbl", "_rows AS rows", f"inline(array({structs}))"
        )
        frames.append(
            profile.selectExpr(
                "tbl",
                "col",
                "rows",
                "nulls",
                "blanks",
                "try_divide(100.0D * (rows - nulls - blanks), CAST(rows AS DOUBLE)) AS filled_pct",
            )
        )
    return _union_all(frames)
