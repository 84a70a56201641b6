"""Export forecasts as text files to a timestamped output folder."""

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecastframe.sources import folders
from forecastframe.sources.csv_files import CSV_DIALECT

# Format of the run timestamp in folder names (24-hour clock).
TIMESTAMP_FORMAT = "%Y-%m-%d %H-%M-%S"
_DIALECT = {**CSV_DIALECT, "lineSep": "\n"}


def get_timestamped_folder(
    spark: SparkSession, prefix: str, run_time: datetime | None = None
) -> str:
    """Return ``prefix`` plus the run time (default: UTC now), with a numeric suffix if it exists."""
    base_path = prefix + (run_time or datetime.now(timezone.utc)).strftime(
        TIMESTAMP_FORMAT
    )
    candidates = chain([base_path], (f"{base_path}_{suffix}" for suffix in count(2)))
    return next(path for path in candidates if not folders.exists(spark, path))


def write_forecasts(
    forecasts_df: DataFrame, keys: Sequence[str], path: str, values_only: bool = False
) -> None:
    """Write rows as CSV to the new folder ``path``; ``values_only`` writes only ``forecast``.

    Each key's lines are contiguous and sorted by ``step``. Numbers keep their full precision.
    """
    sorted_df = forecasts_df.repartition(*keys).sortWithinPartitions(*keys, "step")
    output_df = sorted_df.select("forecast") if values_only else sorted_df
    output_df.write.options(**_DIALECT).csv(path)


def read_forecasts(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_forecasts``, preserving key values exactly."""
    forecasts_df = (
        spark.read.schema(schema).options(**_DIALECT, multiLine=True).csv(path)
    )
    # Keys are never null, so a string field read as null was originally an empty key.
    return forecasts_df.fillna("")
