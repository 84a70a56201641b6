"""Validated model configurations that give jobs a common interface to Holt-Winters and ARIMA."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least, require_choice
from forecastframe.operators import arima, holt_winters

MODEL_NAMES = ("holtwinters", "arima")


@dataclass(frozen=True)
class HoltWinters:
    """Holt-Winters configuration. If ``weights`` are omitted, they are fitted per series."""

    model_type: str = "additive"
    period: int = 7
    weights: tuple[float, float, float] | None = None
    refine: bool = True

    model_columns = holt_winters.MODEL_COLUMNS
    report_columns = holt_winters.REPORT_COLUMNS
    with_path = staticmethod(holt_winters.with_path)
    forecast = staticmethod(holt_winters.forecast)

    def __post_init__(self) -> None:
        require_choice(
            "model type", str(self.model_type).lower(), holt_winters.MODEL_TYPES
        )
        require_at_least("period", self.period, 1)
        weights = self.weights
        if weights is not None and not (
            len(weights) == 3 and all(0 <= w <= 1 for w in weights)
        ):
            raise ValueError(
                f"weights must be three numbers from 0 to 1; got {weights!r}"
            )

    def with_settings(self, series: DataFrame) -> DataFrame:
        """Add this configuration as the literal columns that the Holt-Winters operators read."""
        settings = {"model_type": self.model_type.lower(), "period": int(self.period)}
        settings |= zip(holt_winters.WEIGHT_COLUMNS, map(float, self.weights or ()))
        return series.withColumns(
            {name: F.lit(value) for name, value in settings.items()}
        )

    def fit(self, series: DataFrame) -> DataFrame:
        """Fit the model and return one model row per series."""
        if self.weights is None:
            return holt_winters.fit(self.with_settings(series), self.refine)
        return holt_winters.apply_smoothing(self.with_settings(series))


@dataclass(frozen=True)
class Arima:
    """ARIMA configuration. If ``order`` is omitted, it is selected per series."""

    order: tuple[int, int, int] | None = None
    max_p: int = 5
    max_d: int = 2
    max_q: int = 5

    model_columns = arima.MODEL_COLUMNS
    report_columns = arima.REPORT_COLUMNS
    with_path = staticmethod(arima.with_path)
    forecast = staticmethod(arima.forecast)

    def __post_init__(self) -> None:
        if self.order is not None and len(self.order) != 3:
            raise ValueError(f"order must be (p, d, q); got {self.order!r}")
        for value in (*(self.order or ()), self.max_p, self.max_d, self.max_q):
            require_at_least("an ARIMA order", value, 0)

    def fit(self, series: DataFrame) -> DataFrame:
        """Fit the model and return one model row per series."""
        if self.order is None:
            return arima.auto_fit(series, self.max_p, self.max_d, self.max_q)
        return arima.fit_order(series, self.order, intercept=self.order[1] < 2)


Model = HoltWinters | Arima


def create_model(
    name: str, model_type: str = "multiplicative", period: int = 7
) -> Model:
    """Create a model configuration from job arguments. ARIMA ignores ``model_type`` and ``period``."""
    require_choice("model name", name, MODEL_NAMES)
    return HoltWinters(model_type, period) if name == "holtwinters" else Arima()
