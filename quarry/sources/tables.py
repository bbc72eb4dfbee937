"""Named tables: catalog tables (Parquet or ORC, optionally partitioned) and JDBC tables.

A job that reads or writes "the staging table" takes a :class:`CatalogTable` or a
:class:`JdbcTable`, so the same code runs against the Spark catalog or a database. A table
whose rows are replaced now and then is best a :class:`BucketedTable`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions._util import quote


@dataclass(frozen=True)
class CatalogTable:
    """A managed table ``database.table`` in the session catalog."""

    name: str
    format: str | None = None


@dataclass(frozen=True)
class BucketedTable(CatalogTable):
    """A catalog table whose rows lie in one of ``buckets`` partitions by their ``key``.

    Replacing a row rewrites its bucket and leaves the files of the others. The functions here
    hide the partition column ``bucket``. The number of buckets must stay as it was when the
    table was made; choose it so that a bucket holds a few hundred megabytes.
    """

    key: str = "id"
    buckets: int = 32

    def bucket(self) -> Column:
        """The bucket of a row, as text."""
        return F.pmod(F.xxhash64(F.col(quote(self.key)).cast("string")), F.lit(self.buckets)).cast("string")

    def split(self, df: DataFrame) -> DataFrame:
        """Rows with their bucket, each bucket in one task, so that a write adds one file to it."""
        return df.withColumn("bucket", self.bucket()).repartition("bucket")


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database reached over JDBC.

    For a parallel read give ``partition_column`` (numeric, date or timestamp) with
    ``lower_bound``, ``upper_bound`` and ``num_partitions``; otherwise one task reads it.
    ``batch_size`` and ``max_connections`` shape writes.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    batch_size: int = 1000
    max_connections: int | None = None


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at an explicit location."""
    ddl = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
    if location:
        ddl += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(ddl)


def _qualified(name: str) -> str:
    return ".".join(quote(p) for p in name.split("."))


def write_table(
    df: DataFrame,
    name: str,
    format: str | None = None,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Overwrite (by default) a catalog table; ``name`` may be qualified as ``db.table``.

    With ``partition_by`` each value gets its own folder, and the partition columns move
    to the end of the table's schema.
    """
    writer = df.write.mode(mode)
    if format:
        writer = writer.format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_keeping_definition(df: DataFrame, name: str, format: str | None = None) -> None:
    """Replace a catalog table's rows but keep its definition; create it if missing.

    Columns are lined up by name before the positional insert.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*[quote(c) for c in target_cols]).write.insertInto(name, overwrite=True)
    else:
        write_table(df, name, format=format)


def replace_partitions(df: DataFrame, name: str, column: str, values: Sequence[str], format: str | None = None) -> None:
    """Replace the partitions of a catalog table whose text ``column`` has one of ``values``.

    ``df`` holds all their new rows; a value without any is left empty. Other partitions keep
    their files. The table is created if it is missing.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        write_table(df, name, format=format, partition_by=[column])
        return
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*[quote(c) for c in spark.table(name).columns]).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    filled = {row[0] for row in df.select(column).distinct().collect()}
    for value in set(values) - filled:
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {_qualified(name)} DROP IF EXISTS PARTITION ({quote(column)} = '{text}')")


def read_jdbc(spark: SparkSession, ref: JdbcTable) -> DataFrame:
    """Read a whole database table, in parallel ranges when bounds are given."""
    reader = spark.read.format("jdbc").option("url", ref.url).option("dbtable", ref.table)
    for k, v in ref.properties.items():
        reader = reader.option(k, v)
    if ref.partition_column:
        reader = (
            reader.option("partitionColumn", ref.partition_column)
            .option("lowerBound", str(ref.lower_bound))
            .option("upperBound", str(ref.upper_bound))
            .option("numPartitions", str(ref.num_partitions))
        )
    return reader.load()


def _jdbc_writer(df: DataFrame, ref: JdbcTable, mode: str):
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", ref.url)
        .option("dbtable", ref.table)
        .option("batchsize", str(ref.batch_size))
    )
    if ref.max_connections:
        writer = writer.option("numPartitions", str(ref.max_connections))
    for k, v in ref.properties.items():
        writer = writer.option(k, v)
    return writer


def overwrite_jdbc(df: DataFrame, ref: JdbcTable) -> None:
    """Truncate the target, keeping its definition, then insert in batches."""
    _jdbc_writer(df, ref, "overwrite").option("truncate", "true").save()


def append_jdbc(df: DataFrame, ref: JdbcTable) -> None:
    _jdbc_writer(df, ref, "append").save()


def read_table(spark: SparkSession, ref: CatalogTable | JdbcTable | str) -> DataFrame:
    """Read a catalog table (by name or :class:`CatalogTable`) or a JDBC table."""
    if isinstance(ref, JdbcTable):
        return read_jdbc(spark, ref)
    name = ref.name if isinstance(ref, CatalogTable) else ref
    # Another session (a stream's micro-batch runs in a clone) may have written the table
    # since this session last listed its files.
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    return table.drop("bucket") if isinstance(ref, BucketedTable) else table


def read_buckets(spark: SparkSession, ref: BucketedTable, buckets: Sequence[str]) -> DataFrame:
    """The rows of some buckets; the files of the others aren't opened."""
    spark.catalog.refreshTable(ref.name)
    return spark.table(ref.name).where(F.col("bucket").isin(list(buckets))).drop("bucket")


def replace_buckets(df: DataFrame, ref: BucketedTable, buckets: Sequence[str]) -> None:
    """Replace all rows of some buckets by ``df``."""
    replace_partitions(ref.split(df), ref.name, "bucket", buckets, ref.format)


def overwrite_table(df: DataFrame, ref: CatalogTable | JdbcTable | str) -> None:
    """Replace the rows of a table, keeping its definition."""
    if isinstance(ref, JdbcTable):
        overwrite_jdbc(df, ref)
    elif isinstance(ref, BucketedTable):
        if df.sparkSession.catalog.tableExists(ref.name):
            overwrite_keeping_definition(ref.split(df), ref.name)
        else:
            write_table(ref.split(df), ref.name, format=ref.format, partition_by=["bucket"])
    elif isinstance(ref, CatalogTable):
        overwrite_keeping_definition(df, ref.name, ref.format)
    else:
        overwrite_keeping_definition(df, ref)


def append_table(df: DataFrame, ref: CatalogTable | JdbcTable | str) -> None:
    """Append rows to a table, creating a catalog table if it does not exist yet."""
    if isinstance(ref, JdbcTable):
        append_jdbc(df, ref)
        return
    name = ref.name if isinstance(ref, CatalogTable) else ref
    spark = df.sparkSession
    bucketed = isinstance(ref, BucketedTable)
    if bucketed:
        df = ref.split(df)
    if spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*[quote(c) for c in target_cols]).write.insertInto(name)
    else:
        fmt = ref.format if isinstance(ref, CatalogTable) else None
        write_table(df, name, format=fmt, partition_by=["bucket"] if bucketed else None, mode="append")


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name, then run SQL.

    Column names with spaces or hyphens must be backtick-quoted in ``query``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
