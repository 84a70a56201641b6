"""Monitor live forecast errors and publish a new model version when drift is detected."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions.binding import evaluate_once
from forecastframe.models import HoltWinters
from forecastframe.operators import align, arima, ensemble, holt_winters, reshape
from forecastframe.operators.anomalies import MARGIN
from forecastframe.operators.evaluation import mean_absolute_error
from forecastframe.sources.stored import Layout, ResultTable, SummaryTable
from forecastframe.streaming.runner import StreamJob


@dataclass(frozen=True)
class DriftPolicy:
    """Schedule and thresholds for drift checks; all durations are in slots.

    ``checks`` lists positions in ascending order. Each check covers the history up to its position,
    with a grace period of ``settle`` slots for late data. It triggers once ``quorum`` rows have
    arrived at or after that position, so a single bad timestamp cannot trigger it early. A model
    has drifted if its mean absolute error over the last ``window``, on at least ``min_errors``
    values, exceeds ``tolerance`` times its one-step training RMSE. Regardless of drift, it is
    replaced before its ``lifetime`` expires.
    """

    checks: Sequence[int]
    settle: int = 2
    quorum: int = 3
    window: int = 14
    min_errors: int = 5
    tolerance: float = 1.5
    lifetime: int = 92

    def __post_init__(self) -> None:
        require_at_least("the number of checks", len(self.checks), 1)
        for earlier, later in pairwise(self.checks):
            require_at_least("the step between checks", later - earlier, 1)
        require_at_least("settle", self.settle, 0)
        for name in ("quorum", "window", "min_errors", "lifetime"):
            require_at_least(name, getattr(self, name), 1)

    def after(self, check_pos: int) -> int:
        """Return the position of the next check, or ``check_pos + 1`` if there is none."""
        return next((pos for pos in self.checks if pos > check_pos), check_pos + 1)


def refit_on_drift(
    observations_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    seasonal_model: HoltWinters,
    policy: DriftPolicy,
    row_id: Sequence[str] = (),
) -> StreamJob:
    """Maintain a versioned model registry for summed observations with an ``arrival_pos`` column.

    Series with a missing, drifted or expired model are fitted with both Holt-Winters and ARIMA, and
    the model with the lower one-step error is published with its forecast ``path``. When rows
    arrive for a check that has already run, it and all later checks are rerun for the affected
    series. The resulting versions are therefore independent of arrival order and batch boundaries.
    """
    checks_sql = f"array({', '.join(map(str, policy.checks))})"
    coverage_predicate = (
        f"check -> pos <= check AND arrival_pos <= check + {policy.settle}"
    )
    tagged_df = observations_df.withColumns(
        {
            "seen_by": F.expr(f"array_min(filter({checks_sql}, {coverage_predicate}))"),
            "reached": F.expr(
                f"array_max(filter({checks_sql}, check -> check <= arrival_pos))"
            ),
            "n_rows": F.lit(1).cast("long"),
        }
    )
    merge_exprs = {"value": "sum(value)"}
    layout = Layout(keys)
    totals = SummaryTable(
        f"{folder}/totals", tagged_df, [*keys, "pos", "seen_by"], merge_exprs, layout
    )
    arrival_counts = SummaryTable(
        f"{folder}/clock", tagged_df, ["reached"], {"n_rows": "sum(n_rows)"}
    )

    def read_history(check_pos: int, keys_df: DataFrame | None = None) -> DataFrame:
        history_df = totals.read(keys_df).filter(f"seen_by <= {check_pos}")
        for key in keys:
            history_df = history_df.filter(F.col(key).isNotNull())
        return reshape.to_points(
            align.aggregate_to_slots(history_df, keys, "sum"), keys
        )

    unfitted_df = read_history(0).selectExpr(
        "*", "0 AS version", "'' AS reason", "0D AS live_mae"
    )
    schema_df = _refit(unfitted_df, keys, 0, seasonal_model, policy)
    registry = ResultTable(
        f"{folder}/models", schema_df, [*keys, "trained_through"], layout
    )

    def fit_next_versions(
        check_pos: int, keys_df: DataFrame | None = None
    ) -> DataFrame:
        versions_df = registry.read(keys_df).filter(f"trained_through < {check_pos}")
        to_refit_df = _find_series_to_refit(
            read_history(check_pos, keys_df), versions_df, keys, check_pos, policy
        )
        return _refit(to_refit_df, keys, check_pos, seasonal_model, policy)

    def run_check(check_pos: int, commit: str) -> None:
        is_rerun = any(
            name.startswith(f"check {check_pos} ") for name in registry.commits()
        )
        input_df = totals.changes(commit) if is_rerun else totals.read()
        covered_df = input_df.filter(f"seen_by <= {check_pos}")
        registry_commit = f"check {check_pos} after {commit}"
        if covered_df.isEmpty():
            return
        if is_rerun:
            keys_df = covered_df.select(*keys).distinct()
            stale_keys_df = keys_df.withColumn("trained_through", F.lit(check_pos))
            registry.replace(
                registry_commit, stale_keys_df, fit_next_versions(check_pos, keys_df)
            )
        else:
            # A check's first run covers every series and replaces nothing, so it needs no key filter.
            registry.upsert(registry_commit, fit_next_versions(check_pos))

    def process_batch(commit: str, batch_df: DataFrame) -> None:
        totals.upsert(commit, batch_df.filter("seen_by IS NOT NULL"))
        arrival_counts.upsert(commit, batch_df.filter("reached IS NOT NULL"))
        arrivals = arrival_counts.read().collect()
        for check_pos in policy.checks:
            if (
                sum(row.n_rows for row in arrivals if row.reached >= check_pos)
                >= policy.quorum
            ):
                run_check(check_pos, commit)

    return StreamJob(tagged_df, process_batch, folder, registry, row_id)


def _find_series_to_refit(
    points_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    check_pos: int,
    policy: DriftPolicy,
) -> DataFrame:
    """Return the series that need a new model, with the ``reason`` and current ``version``."""
    latest_version_sql = "max_by(struct(version, trained_through AS origin, rmse, path), version) AS newest"
    latest_df = (
        versions_df.groupBy(*keys)
        .agg(F.expr(latest_version_sql))
        .select(*keys, "newest.*")
    )
    recent_actuals = reshape.points_between(
        f"greatest(origin, {check_pos - policy.window}) + 1", "origin + size(path)"
    )
    evaluation_df = evaluate_once(
        points_df.join(latest_df, list(keys), "left"), actuals=recent_actuals
    )
    reason_sql = f"""CASE
        WHEN version IS NULL THEN 'new'
        WHEN size(actuals) >= {policy.min_errors}
             AND live_mae > {policy.tolerance}D * rmse + {MARGIN}D THEN 'drift'
        WHEN {policy.after(check_pos)} > origin + size(path) THEN 'expired' END"""
    return (
        evaluate_once(evaluation_df, live_mae=mean_absolute_error("path"))
        .select(
            *keys, "points", "live_mae", "version", F.expr(reason_sql).alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def _refit(
    to_refit_df: DataFrame,
    keys: Sequence[str],
    check_pos: int,
    seasonal_model: HoltWinters,
    policy: DriftPolicy,
) -> DataFrame:
    """Return the next model version for each series that Holt-Winters or ARIMA can fit."""
    series_df = seasonal_model.with_settings(reshape.to_series(to_refit_df))
    fitted_df = ensemble.fit_both(series_df, policy.lifetime, check_pos)
    use_hw_sql = "hw_status = 'ok' AND (sse / n_errors <= sigma2) IS NOT FALSE"
    return (
        fitted_df.filter("'ok' IN (hw_status, arima_status)")
        .withColumn("hw", F.expr(use_hw_sql))
        .selectExpr(
            *keys,
            "coalesce(version, 0) + 1 AS version",
            f"{check_pos} AS trained_through",
            "reason",
            "live_mae",
            "if(hw, 'holtwinters', 'arima') AS model_name",
            "sqrt(if(hw, sse / n_errors, sigma2)) AS rmse",
            *(
                f"if(hw, {name}, NULL) AS {name}"
                for name in holt_winters.WEIGHT_COLUMNS
            ),
            *(f"if(hw, NULL, {name}) AS {name}" for name in arima.REPORT_COLUMNS),
            "if(hw, hw_path, arima_path) AS path",
        )
    )
