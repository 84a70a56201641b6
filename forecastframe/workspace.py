"""Run folders and intermediate tables on the cluster's shared storage."""

import logging
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique path under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return that table."""
    df.write.parquet(path, partitionBy=partition_by)
    _log.info("stored %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` on shared storage so it is computed once and survives executor loss."""
    return store(df, new_run_folder(df.sparkSession, prefix))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_process_local_folder()


@cache
def _get_process_local_folder() -> str:
    """Return a per-process temp folder for local mode, where all tasks share the local disk."""
    return tempfile.mkdtemp(prefix="forecastframe-")
