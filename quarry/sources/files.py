"""Delimited-file readers and writers, plus Parquet table folders.

CSV options are fixed on both sides so a written export reads back unchanged: double
quotes quote and escape, surrounding spaces are kept, an unquoted empty field is NULL
and a quoted empty field ("") is ''. (Spark's reader would turn both into NULL, because a
quoted empty field equals the default null text; reading with a null text that never
occurs keeps them apart.) Pass an explicit schema wherever it is known: schema
inference costs a full extra pass over the input.

A quoted field may hold line breaks. To find where its record ends, one task reads each file
from the start; a few huge files that are known to have one record per line are read in
parallel with ``multiline=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ = {**_COMMON, "nullValue": "\u0000"}


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """A CSV export with a header; every column is a string."""
    return spark.read.options(**_READ).option("sep", sep).option("multiLine", multiline).csv(path)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", multiline: bool = True
) -> DataFrame:
    """A CSV export with a header and typed columns.

    With ``schema`` the columns are taken by position under its names, read as text and
    cast leniently to its types (:func:`quarry.functions.casts.lenient_cast`): '3.0' in an
    integer column is 3, and text that does not fit a type becomes NULL instead of
    failing the job. No inference pass runs. Without ``schema`` Spark infers the types
    from the data, which costs a full extra pass; times are read as UTC.
    """
    from quarry.functions.casts import lenient_cast

    reader = spark.read.options(**_READ).option("sep", sep).option("mode", "PERMISSIVE").option("multiLine", multiline)
    if schema is None:
        return reader.option("inferSchema", "true").option("timeZone", "UTC").csv(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = reader.schema(text).csv(path)
    return raw.select(
        *[lenient_cast(F.col(f"`{f.name}`"), StringType(), f.dataType).alias(f.name) for f in schema.fields]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """Write a CSV folder with a header line; by default fail if the folder exists."""
    df.write.options(**_COMMON).option("sep", sep).mode(mode).csv(path)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _locate(spark: SparkSession, path: str):
    """The path and the Hadoop file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` ran to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def stream_parquet_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` of a table folder read as a stream: each new file is new input.

    A table kept as a single file is selected from its folder by name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
