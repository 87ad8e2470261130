"""Readers for the input tables: Parquet files or directories with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import INPUT_TABLES, to_ddl
from kerbside.sources import files

# Cap the micro-batch size so that a failure while processing a backlog doesn't lose all progress.
BYTES_PER_BATCH = 256 * 1024**3


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` as a streaming file source."""
    path = get_table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
