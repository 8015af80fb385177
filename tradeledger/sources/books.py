"""Typed scans of the book tables.

A ``Books`` bundle reads each table lazily with its declared schema, so a
job that touches three tables scans three files and Catalyst prunes the
columns and pushes the filters of the job into each Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.session import exists
from tradeledger.sources.schemas import ALL_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # A timestamp without zone read from Parquet is still a timestamp column.
    return isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType)


def check_schema(name: str, stored: T.StructType) -> list[str]:
    """Differences between a stored schema and the declared one."""
    declared = TABLE_SCHEMAS[name]
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{name}.{field.name}: missing")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(f"{name}.{field.name}: {found[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    return problems


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               strict: bool = True) -> DataFrame:
    """Read one book table in Parquet, CSV or JSON with its declared schema.

    Parquet files carry their own schema; it is checked against the
    declared one and a mismatch raises ``SchemaMismatch`` when ``strict``.
    Text formats are read with the declared schema directly.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        problems = check_schema(name, df.schema)
        if problems and strict:
            raise SchemaMismatch("; ".join(problems))
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def load_jdbc_table(spark: SparkSession, name: str, url: str, table: str | None = None,
                    partition_column: str | None = None, lower_bound: str | None = None,
                    upper_bound: str | None = None, num_partitions: int = 64,
                    properties: dict | None = None) -> DataFrame:
    """Read a book table from a relational database with the same columns.

    With a partition column (the business date, for orders) and its bounds,
    Spark splits the read into ``num_partitions`` range queries that run as
    parallel tasks; filters and the column list are pushed into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def snapshot_parts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Where a published snapshot keeps its tables, by its manifest; nothing for other folders."""
    manifest = os.path.join(folder, "_manifest")
    if not exists(spark, manifest):
        return {}
    rows = spark.read.schema("table_name string, paths array<string>").json(manifest).collect()
    return {r.table_name: r.paths for r in rows if r.paths}


class Books:
    """The book tables of one snapshot folder, read on first use.

    A table is the file or folder named after it or, in a published snapshot, the
    parts that the manifest names for it.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 strict: bool = True, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.strict = strict
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._replaced = set(self._cache)
        self._parts: dict[str, list[str]] | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def parts(self, name: str) -> list[str]:
        """The Parquet paths that hold a table; none if it was replaced or is kept as text."""
        if name in self._replaced or self.fmt != "parquet":
            return []
        if self._parts is None:
            self._parts = snapshot_parts(self.spark, self.folder)
        return self._parts.get(name, [self.path(name)])

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            parts = self.parts(name) or [self.path(name)]
            if len(parts) > 1:  # the first part was checked when the others were added to it
                self._cache[name] = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*parts)
            else:
                self._cache[name] = load_table(self.spark, name, parts[0], self.fmt, self.strict)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "Books":
        """The same books with some tables replaced (a new snapshot)."""
        books = Books(self.spark, self.folder, self.fmt, self.strict, self._cache | tables)
        books._replaced, books._parts = self._replaced | set(tables), self._parts
        return books

    def register(self, names: list[str] | None = None) -> list[str]:
        """Make tables queryable by name from SQL."""
        names = names or [n for n in ALL_TABLES if n != "requests"]
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return names


def load_books(books: Books, names: list[str] | None = None) -> DataFrame:
    """What was loaded per table: rows as stored and distinct ids.

    Every table is read with its declared schema (a mismatch fails the
    job) and registered as a view for later SQL.  The counts come from one
    aggregate per table; the union of one-row results is tiny.
    """
    names = names or ALL_TABLES
    rows = []
    for name in names:
        df = books.table(name)
        first = df.columns[0]
        df.createOrReplaceTempView(name)
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count_distinct(first).alias("distinct_ids"))
                    .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
