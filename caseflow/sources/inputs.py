"""Readers for the input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.schemas import INPUT_TABLES


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file stream source accepts a single file only through a glob, which also matches a directory.
    return reader.parquet(input_path(data_dir, f"{{{table}}}"))
