"""The fixed-frequency time index shared by all series in a table.

Operators work on integer positions. The index converts between positions and timezone-naive
timestamps, so neither the session time zone nor daylight saving time can shift a value.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TimestampLike = str | date | datetime

# Each step unit as a multiple of minutes, days or months.
STEP_UNITS = {
    "minute": (1, "minute"),
    "hour": (60, "minute"),
    "day": (1, "day"),
    "week": (7, "day"),
    "month": (1, "month"),
    "quarter": (3, "month"),
}
_STEP = re.compile(rf"([1-9][0-9]*) ({'|'.join(STEP_UNITS)})s?")


@dataclass(frozen=True)
class TimeIndex:
    """An index of ``size`` consecutive slots of ``count`` minutes, days or months from ``start``.

    Slots follow local time in ``tz``. The time zone applies only to timezone-aware input;
    dates and naive timestamps are used without conversion.
    """

    start: datetime
    size: int
    count: int = 1
    unit: str = "day"
    tz: str = "UTC"

    @classmethod
    def between(
        cls,
        start: TimestampLike,
        end: TimestampLike,
        step: str = "1 day",
        tz: str = "UTC",
    ) -> TimeIndex:
        """Create an index from the slot containing ``start`` through the slot containing ``end``.

        ``step`` is an interval such as ``"5 minutes"`` or ``"1 month"``. ``start`` is truncated
        to the step's base unit: minute, day or month.
        """
        step_match = _STEP.fullmatch(step)
        if not step_match:
            raise ValueError(
                f"step must read like '1 day' or '5 minutes'; got {step!r}"
            )
        multiplier, unit = STEP_UNITS[step_match[2]]
        aligned_start = _to_local_datetime(start, tz).replace(second=0, microsecond=0)
        if unit != "minute":
            aligned_start = aligned_start.replace(hour=0, minute=0)
        if unit == "month":
            aligned_start = aligned_start.replace(day=1)
        index = cls(aligned_start, 1, int(step_match[1]) * multiplier, unit, tz)
        last_pos = index.position_of(end)
        if last_pos < 0:
            raise ValueError(f"start {start} is after end {end}")
        return replace(index, size=last_pos + 1)

    @property
    def last(self) -> int:
        """Position of the last slot."""
        return self.size - 1

    def part(self, first_pos: int, last_pos: int) -> TimeIndex:
        """Return the slice of this index from ``first_pos`` to ``last_pos``, inclusive."""
        if self.unit == "month":
            year, month = divmod(
                12 * self.start.year + self.start.month - 1 + first_pos * self.count, 12
            )
            start = self.start.replace(year=year, month=month + 1)
        else:
            start = self.start + timedelta(**{f"{self.unit}s": first_pos * self.count})
        return replace(self, start=start, size=last_pos - first_pos + 1)

    def position_of(self, ts: TimestampLike) -> int:
        """Return the position of the slot containing ``ts``, which may be out of bounds."""
        ts = _to_local_datetime(ts, self.tz)
        if self.unit == "month":
            months = 12 * (ts.year - self.start.year) + ts.month - self.start.month
            return months // self.count
        return (ts - self.start) // timedelta(**{f"{self.unit}s": self.count})

    def position(self, ts: str) -> Column:
        """Return the position of the naive timestamp ``ts``, a column name or SQL expression."""
        return F.expr(self.position_sql(ts))

    def position_sql(self, ts: str) -> str:
        """Return the SQL expression for ``position``."""
        if self.unit == "month":
            elapsed = f"12 * (year({ts}) - {self.start.year}) + month({ts}) - {self.start.month}"
        elif self.unit == "day":
            elapsed = f"datediff(CAST({ts} AS DATE), {self._start_date})"
        else:
            elapsed = (
                f"CAST(CAST({ts} AS TIMESTAMP_NTZ) - {self._start_time} AS BIGINT) / 60"
            )
        return f"CAST(floor(({elapsed}) / {self.count}) AS INT)"

    def label(self, pos: str | int = "pos") -> Column:
        """Return the start of the slot at ``pos``: a naive timestamp for minute steps, else a date.

        Positions past the end of the index are extrapolated, which provides the forecast dates.
        """
        elapsed = f"({pos}) * {self.count}"
        if self.unit == "month":
            return F.expr(f"add_months({self._start_date}, {elapsed})")
        if self.unit == "day":
            return F.expr(f"date_add({self._start_date}, {elapsed})")
        return F.expr(f"{self._start_time} + INTERVAL 1 MINUTE * ({elapsed})")

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the index as a DataFrame with ``pos`` and ``ts`` columns."""
        positions_df = spark.range(self.size).selectExpr("CAST(id AS INT) AS pos")
        return positions_df.withColumn("ts", self.label())

    @property
    def _start_date(self) -> str:
        return f"DATE'{self.start.date().isoformat()}'"

    @property
    def _start_time(self) -> str:
        return f"TIMESTAMP_NTZ'{self.start.isoformat(' ')}'"


def _to_local_datetime(ts: TimestampLike, tz: str) -> datetime:
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if not isinstance(ts, date):
        raise ValueError(f"a bound must be a date, a datetime or ISO text; got {ts!r}")
    if not isinstance(ts, datetime):
        return datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is None:
        return ts
    return pd.Timestamp(ts).tz_convert(tz).tz_localize(None).to_pydatetime()


# Daily index for jobs without a date range. As with every daily index that starts on a Monday,
# position modulo 7 gives the weekday.
ALL_DAYS = TimeIndex.between(date.min, date.max)
