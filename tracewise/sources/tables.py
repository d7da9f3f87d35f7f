"""Reading tables with their declared schemas, and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def enforce_schema(df: DataFrame, declared: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and project it to the declared columns.

    Fails on a missing column or one of another type; extra columns are
    dropped by the projection, which Spark prunes from the scan.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` and enforce its schema."""
    declared = schemas.ALL_TABLES[name]
    return enforce_schema(spark.read.parquet(table_path(base_dir, name)), declared, name)


def read_jdbc_table(spark: SparkSession, url: str, name: str,
                    options: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    table: str | None = None) -> DataFrame:
    """Read a registry table from a database and enforce its declared schema.

    With ``partition_column`` (a numeric key such as ``patient_id``) and its
    bounds, Spark issues ``num_partitions`` range queries in parallel
    instead of one.  Timestamps are read without a time zone, as declared.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", table or name).option("preferTimestampNTZ", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower_bound),
                                upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return enforce_schema(reader.load(), schemas.ALL_TABLES[name], name)


class TableSet:
    """Lazily opened tables, each read with its declared schema.

    By default ``<base_dir>/<name>.parquet``; ``reader(spark, name)`` reads
    from elsewhere, for example :func:`read_jdbc_table`.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, reader=None):
        self.spark = spark
        self.base_dir = base_dir
        self._reader = reader or (lambda session, name: read_table(session, base_dir, name))
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._reader(self.spark, name)
        return self._cache[name]

    def registry(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in schemas.REGISTRY}


def registry_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL-key count of each registry table.

    The tables must already be schema-checked (see :func:`read_table`); each
    count is one scan of the key column only.
    """
    parts = []
    for name, (_, key) in schemas.REGISTRY.items():
        parts.append(tables[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table; CSV keeps a header and loses no text.

    Spark's CSV defaults trim surrounding spaces and escape with a
    backslash; both would change stored text, so they are switched off.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(header=True, escape='"', emptyValue='""',
                       ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with its known schema.

    CSV values may hold line breaks, so a CSV file is read by one task.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(header=True, escape='"', multiLine=True,
                              ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path)
    return reader.format(fmt).load(path)


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the registry scan returns, used to test the plan.
REGISTRY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows FROM {name}"
    for name, (_, key) in schemas.REGISTRY.items())
