"""High-level API for forecasting directly from a raw DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecastframe.arguments import require_at_least, require_choice
from forecastframe.functions.gaps import FILL_METHODS
from forecastframe.models import Arima, HoltWinters, Model
from forecastframe.operators import align, reshape
from forecastframe.operators.fill import fill_gaps
from forecastframe.time_index import TimestampLike, TimeIndex

# The operators add these columns, so their names cannot be used for key columns.
_RESERVED_COLUMNS = {
    *(
        "ts",
        "pos",
        "value",
        "earlier",
        "later",
        "filled",
        "source_pos",
        "points",
        "first_pos",
    ),
    *("vals", "z", "residuals", "css", "path", "step", "forecast"),
    *HoltWinters.model_columns,
    *Arima.model_columns,
}


@dataclass(frozen=True)
class Predictor:
    """Resamples ``table`` to one series per key on ``index`` and forecasts each series.

    ``agg`` aggregates the rows in each time slot and ``fill`` imputes gaps. ``edges`` handles
    leading and trailing gaps: ``trim`` models a series from its first to its last observation,
    while ``hold`` pads with those values. Rows are deduplicated on ``row_id``, if given.
    """

    table: DataFrame
    keys: Sequence[str]
    time_col: str
    value_col: str
    index: TimeIndex
    agg: str = "last"
    fill: str = "linear"
    edges: str = "trim"
    row_id: Sequence[str] = ()

    def __post_init__(self) -> None:
        require_at_least("the number of key columns", len(self.keys), 1)
        if reserved_keys := [
            key for key in self.keys if key.lower() in _RESERVED_COLUMNS
        ]:
            raise ValueError(
                f"rename the key columns {reserved_keys}; the results use those names"
            )
        require_choice("agg", self.agg, align.AGGREGATES)
        require_choice("fill method", self.fill, FILL_METHODS)
        require_choice("edges", self.edges, ("trim", "hold"))

    @classmethod
    def of_whole_table(
        cls,
        table: DataFrame,
        time_col: str,
        value_col: str,
        start: TimestampLike,
        end: TimestampLike,
        name: str,
        tz: str = "UTC",
        **options,
    ) -> "Predictor":
        """Treat all rows as one daily series keyed by ``name``; bounds are truncated to the day."""
        index = TimeIndex.between(start, end, tz=tz)
        keyed = align.with_constant_key(table, name)
        return cls(keyed, ["series_key"], time_col, value_col, index, **options)

    def observations(self) -> DataFrame:
        """Return the valid input rows."""
        return align.observations(
            self.table,
            self.keys,
            self.time_col,
            self.value_col,
            self.index,
            row_id=self.row_id,
        )

    def slots(self) -> DataFrame:
        """Aggregate the observations to one row per key and observed slot."""
        return align.aggregate_to_slots(self.observations(), self.keys, self.agg)

    def prepared(self) -> DataFrame:
        """Return one row per key and index slot, with gaps filled and the timestamp in ``ts``."""
        filled = fill_gaps(self.slots(), self.keys, self.fill, self.index)
        return filled.withColumn("ts", self.index.label())

    def points(self) -> DataFrame:
        """Return one row per key with an array of its observed slots."""
        return reshape.to_points(self.slots(), self.keys)

    def series(self) -> DataFrame:
        """Return one row per key with the gap-filled series used as model input."""
        series = reshape.to_series(self.points(), self.fill)
        return (
            reshape.pad_with_edge_values(series, self.index)
            if self.edges == "hold"
            else series
        )

    def fit(self, model: Model) -> DataFrame:
        """Fit ``model`` and return one row per key with its ``status``, to save or predict from."""
        return model.fit(self.series()).select(*self.keys, *model.model_columns)

    def predict(
        self, model: Model, horizon: int = 1, fitted: DataFrame | None = None
    ) -> DataFrame:
        """Forecast past the index, returning ``step``, ``ts``, ``forecast`` and report columns.

        Pass a saved result of ``fit`` as ``fitted`` to skip refitting. It must come from an
        index with the same start and step, though that index may end earlier.
        """
        require_at_least("horizon", horizon, 1)
        models = self.fit(model) if fitted is None else fitted
        return model.forecast(models, horizon, self.index.last).select(
            *self.keys,
            "step",
            self.index.label().alias("ts"),
            "forecast",
            *model.report_columns,
        )

    def holt_winters(self, model_type: str, horizon: int, period: int) -> DataFrame:
        """Forecast with Holt-Winters, reporting the fitted smoothing parameters and ``sse``."""
        return self.predict(HoltWinters(model_type, period), horizon)

    def arima(self, horizon: int) -> DataFrame:
        """Forecast with auto-ARIMA, reporting the orders, coefficients and scores."""
        return self.predict(Arima(), horizon)
