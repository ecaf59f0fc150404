"""Projections, joins, aggregates and views as the pipelines write them.

Most are a single DataFrame call; they are named here so that the cleansing
and report code reads as the rules it implements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a target table's types and order, leaving out extra columns;
    a value that does not fit becomes NULL (missing columns read NULL)."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def null_fill(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a default per column."""
    return df.na.fill(defaults)


def regexp_replace_all(df: DataFrame, col: str, pattern: str, text: str) -> DataFrame:
    """Replace every match of ``pattern`` (``^$`` matches only the empty text)."""
    return df.withColumn(col, F.regexp_replace(col, pattern, text))


def audit_stamp(df: DataFrame, col: str, now=None, date_only: bool = False) -> DataFrame:
    """Stamp rows with the run time (``now``, or the statement's time when None);
    ``date_only`` stamps midnight of that day."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(col, F.to_date(ts).cast("timestamp") if date_only else ts)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join with one copy of the key columns; NULL keys never match."""
    return left.join(right, list(keys), how)


def parent_exists(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Children whose key has a parent; a parent delivered twice never doubles a child."""
    return child.join(parent.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")


def without_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (NOT EXISTS)."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def group_measures(df: DataFrame, keys: Sequence[Column | str], measures: dict[str, Column], having: Column | None = None) -> DataFrame:
    """GROUP BY keys (expressions allowed) with named measures and an optional HAVING."""
    out = df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])
    return out if having is None else out.filter(having)


def sort_nulls_first(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULLs first (a range-partitioned sort, no single task)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL; the view keeps the plan it was given."""
    df.createOrReplaceTempView(name)
    return df


def sql_with(spark: SparkSession, ctes: dict[str, str], select: str) -> DataFrame:
    """Run a statement with named subqueries (``WITH name AS (...)``)."""
    head = ",\n".join(f"{n} AS ({q})" for n, q in ctes.items())
    return spark.sql(f"WITH {head}\n{select}")


def insert_values(spark: SparkSession, target: DataFrame, rows: list[tuple], ddl: str, casts: dict[str, Column]) -> DataFrame:
    """Target plus literal rows given with the column types in ``ddl``;
    ``casts`` turns literal columns into target columns (for example date text
    into a timestamp). Target columns the literals lack read NULL."""
    lit = spark.createDataFrame(rows, ddl).withColumns(casts)
    cols = []
    for f in target.schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in lit.columns else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return target.unionByName(lit.select(cols))
