"""Time series forecasting for keyed, timestamped data on Apache Spark."""

from forecastframe.jobs.forecast_job import run_forecast_job
from forecastframe.jobs.predictor import Predictor
from forecastframe.models import Arima, HoltWinters
from forecastframe.sources.csv_files import CsvLayout
from forecastframe.time_index import TimeIndex

__all__ = [
    "Arima",
    "CsvLayout",
    "HoltWinters",
    "Predictor",
    "TimeIndex",
    "run_forecast_job",
]
