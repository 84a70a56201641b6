"""Read and validate observations from CSV files that may contain malformed lines."""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.arguments import require_choice
from forecastframe.functions.binding import evaluate_once
from forecastframe.functions.numbers import finite_or_null, parse_decimal
from forecastframe.operators.balance import task_count
from forecastframe.sources import folders
from forecastframe.sources.tables import create_file_stream_reader

# RFC 4180: commas separate fields, and quotes inside a quoted field are doubled.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_OFFSET = "Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?"
# "plain" is yyyy-MM-dd with optional HH:mm:ss. "iso" also accepts a T separator, omitted
# seconds, fractional seconds, and a UTC offset.
TIME_FORMATS = {
    "plain": rf"\A{_DATE}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z",
    "iso": rf"\A{_DATE}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?({_OFFSET})?)?\z",
}
# Spark percent-encodes the file name but leaves plus signs unescaped.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


@dataclass(frozen=True)
class CsvLayout:
    """Time, key and value column mapping for CSV files that share the same columns.

    ``header`` lists all columns in order. If omitted, batch reads infer them from a header line
    and streaming reads expect only these three. ``time_format`` is one of ``TIME_FORMATS``;
    timestamps with an offset are converted to UTC.
    """

    time: str = "ACPT_DATE"
    key: str = "key"
    value: str = "DCLR_USD_PRC"
    header: Sequence[str] | None = None
    time_format: str = "plain"

    def __post_init__(self) -> None:
        require_choice("time format", self.time_format, TIME_FORMATS)
        for name in self.roles:
            require_choice("a column", name, self.header or self.roles)

    @property
    def roles(self) -> tuple[str, str, str]:
        """The names of the time, key and value columns."""
        return self.time, self.key, self.value


DEFAULT_LAYOUT = CsvLayout()


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read lines under ``path`` as ``file_name``, ``line``, ``ts``, ``series_key`` and ``value``.

    ``reason`` holds the rejection reason and is null for valid lines. An unparseable value
    becomes null without rejecting the line. Header lines are skipped.
    """
    return _parse_lines(spark.read.text(path, recursiveFileLookup=True), layout)


def stream_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = DEFAULT_LAYOUT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``path``, parsing them as ``read_csv`` does."""
    reader = create_file_stream_reader(spark, "value STRING", files_per_batch)
    return _parse_lines(reader.text(path, recursiveFileLookup=True), layout)


def get_valid_observations(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed observations."""
    return lines_df.filter("reason IS NULL").select(
        "file_name", "ts", "series_key", "value"
    )


def rejected(lines_df: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with its ``reason``."""
    return lines_df.filter("reason IS NOT NULL").select("file_name", "line", "reason")


def unpack_archive(archive_df: DataFrame, folder: str) -> str:
    """Write rows of ``file_name``, ``line_id`` and ``line_text`` as files in a new ``folder``.

    Each file becomes a partition directory of ordered part files, so that multiple tasks can
    write a large file in parallel.
    """
    sort_columns = ("file_name", "line_id")
    partitioned_df = archive_df.repartitionByRange(
        task_count(archive_df.sparkSession), *sort_columns
    )
    lines_df = partitioned_df.sortWithinPartitions(*sort_columns).select(
        "file_name", "line_text"
    )
    lines_df.write.partitionBy("file_name").text(folder)
    return folder


def read_unpacked(
    spark: SparkSession, folder: str, layout: CsvLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read the output of ``unpack_archive`` like ``read_csv``, keeping the original file names."""
    if not any(
        name.startswith("file_name=") for name in folders.list_names(spark, folder)
    ):
        return read_csv(spark, folder, layout)
    raw_df = spark.read.schema("value STRING, file_name STRING").text(folder)
    return _parse_lines(raw_df, layout, file_name="coalesce(file_name, '')")


def _find_header_line(raw_df: DataFrame, layout: CsvLayout) -> str:
    if layout.header or raw_df.isStreaming:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(layout.header or layout.roles)
        return buffer.getvalue()
    column_names = F.split(F.translate("value", '"', ""), ",")
    has_required_columns = (
        F.size(F.array_except(F.lit(list(layout.roles)), column_names)) == 0
    )
    header_row = raw_df.filter(
        F.col("value").contains(layout.time) & has_required_columns
    ).first()
    if header_row is None:
        raise ValueError(f"no header line names all of the columns {layout.roles}")
    return header_row.value


def _parse_timestamp(text: Column, time_format: str) -> Column:
    pattern = TIME_FORMATS[time_format]
    ts = text.try_cast("timestamp_ntz")
    if time_format == "iso":
        offset = F.regexp_extract(text, pattern, 4)
        local_ts = F.left(text, F.length(text) - F.length(offset)).try_cast(
            "timestamp_ntz"
        )
        offset_hhmm = F.rpad(F.translate(offset, "Z:", "+"), 5, "0").cast("int")
        ts = local_ts - F.make_dt_interval(
            hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
        )
    return F.when(text.rlike(pattern), ts)


def _parse_lines(
    raw_df: DataFrame, layout: CsvLayout, file_name: str = _FILE_NAME
) -> DataFrame:
    """Validate each line's quoting and field count, then parse it with Spark's CSV parser.

    Without this check the parser repairs broken quoting, and would read a line truncated inside
    a quoted value as a smaller value.
    """
    header_line = _find_header_line(raw_df, layout)
    header = next(csv.reader([header_line]))
    lines_df = raw_df.selectExpr(f"{file_name} AS file_name", "value AS line")
    well_formed = F.col("line").rlike(rf"\A{','.join([_FIELD] * len(header))}\z")
    schema = ", ".join(f"c{i} STRING" for i in range(len(header)))
    fields = F.when(well_formed, F.from_csv("line", schema, CSV_DIALECT))
    parsed_df = evaluate_once(
        lines_df.filter(F.col("line") != header_line), fields=fields
    )
    time, key, value = (F.col(f"fields.c{header.index(name)}") for name in layout.roles)
    typed_df = evaluate_once(
        parsed_df,
        ts=_parse_timestamp(time, layout.time_format),
        series_key=key,
        value=parse_decimal(value),
    )
    reason_sql = """CASE WHEN trim(line) = '' THEN 'blank'
                     WHEN fields IS NULL THEN 'malformed'
                     WHEN ts IS NULL THEN 'bad_time'
                     WHEN coalesce(series_key, '') = '' THEN 'empty_key' END"""
    validation_columns = {
        "value": finite_or_null(F.col("value")),
        "reason": F.expr(reason_sql),
    }
    return typed_df.withColumns(validation_columns).drop("fields")
