"""Plain table reads and writes (Parquet and CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolap import schema


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of ``<name>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset; filters and projections applied later reach the scan."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header line.

    Without ``schema`` the column types are inferred from the text (an extra pass
    over the file); with one, fields are parsed straight into the declared types.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; by default fail when ``path`` already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.ONTIME)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.AIRPORTS)


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.CARRIERS)


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.STATES)


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.EXTRACT_LINES)


def flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, schema.FLIGHT_TIMES)
