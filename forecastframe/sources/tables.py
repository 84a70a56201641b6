"""Readers for the Parquet tables in a data directory, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a file stream, oldest file first."""
    reader = create_file_stream_reader(
        spark, read_table(spark, data_dir, name).schema, files_per_batch
    )
    # A file stream accepts a single file only through a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that includes files over a week old, which Spark skips by default.

    Without ``files_per_batch``, a backlog runs as a single micro-batch. For the stateless streams
    here that is equivalent to a batch job, and computes each series once instead of once per batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
