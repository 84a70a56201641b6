"""Command-line interface for the batch job: ``python -m forecastframe --help``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from forecastframe.jobs.forecast_job import run_forecast_job
from forecastframe.models import MODEL_NAMES
from forecastframe.operators.align import AGGREGATES
from forecastframe.sources.csv_files import DEFAULT_LAYOUT, TIME_FORMATS, CsvLayout


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the batch job."""
    parser = argparse.ArgumentParser(
        prog="forecastframe",
        description="Forecast every key of a folder of CSV files.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("input_path", help="CSV file or folder")
    add("output_prefix", help="the output folder is this plus the run time")
    add("--start", required=True, help="first day to train on")
    add("--end", required=True, help="last day to train on")
    add("--model-name", choices=MODEL_NAMES, default="holtwinters", help="model family")
    add("--model-type", default="multiplicative", help="additive or multiplicative")
    add("--period", type=int, default=7, help="steps in a season")
    add("--horizon", type=int, default=31, help="steps to forecast")
    add("--step", default="1 day", help="length of a step")
    add(
        "--agg",
        choices=AGGREGATES,
        default="last",
        help="how the figures of a step merge",
    )
    add(
        "--time-format",
        choices=TIME_FORMATS,
        default="plain",
        help="how times are spelled",
    )
    add("--time-col", default=DEFAULT_LAYOUT.time, help="column of the time")
    add("--key-col", default=DEFAULT_LAYOUT.key, help="column of the series key")
    add("--value-col", default=DEFAULT_LAYOUT.value, help="column of the measure")
    add(
        "--values-only",
        action="store_true",
        help="write just the forecast on each line",
    )
    add("--keep-rejected", action="store_true", help="also store the unusable lines")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print its output directory, key counts by status and rejected line count."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    column_names = [options.pop(name) for name in ("time_col", "key_col", "value_col")]
    layout = CsvLayout(*column_names, time_format=options.pop("time_format"))
    spark = SparkSession.builder.appName("forecastframe").getOrCreate()
    try:
        run = run_forecast_job(spark, layout=layout, **options)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))
    print(run.folder)
    for status, n_keys in sorted(run.models.groupBy("status").count().collect()):
        print(f"{status}: {n_keys}")
    print(f"rejected lines: {sum(run.rejected_lines.values())}")


if __name__ == "__main__":
    main()
