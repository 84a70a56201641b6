"""Scalability tests for skew handling, physical plan efficiency and shared working directories."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecastframe import kernels, workspace
from forecastframe.jobs import requests
from forecastframe.operators import balance
from forecastframe.plans import (
    decomposition,
    delivery,
    portfolio,
    preparation,
    smoothing,
)
from tests.support import assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_balances_skewed_key_and_preserves_rows(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "if(id > 400, 1, if(id > 9, id, NULL)) AS k"
    )
    lookup_df = spark.range(300).selectExpr("id AS k", "-id AS payload")
    joined_df = balance.salted_left_join(skewed_df, lookup_df, ["k"], ["id"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * 4000 / balance.task_count(spark)


def test_ranks_are_contiguous_across_range_partitions_of_large_group(spark):
    team_expr = "if(id % 4 = 0, id % 50, 25) AS team"
    df = spark.range(3000).selectExpr("id", team_expr, "id % 3 AS score")
    expected_rank = F.row_number().over(
        Window.partitionBy("team").orderBy("score", "id")
    )
    ranked_df = balance.rank_within_groups(
        df, ["team"], ["score", "id"], "place", rows_per_task=100
    )
    assert_same_rows(ranked_df, df.withColumn("place", expected_rank))


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (preparation.fill_linear, 2, 0),
        (preparation.prepare_series, 3, 0),
        (preparation.clean_outliers, 3, 0),
        (decomposition.weighted_moving_average, 3, 0),
        (decomposition.centered_moving_average, 2, 0),
        (decomposition.hw_initial_state, 1, 0),
        (decomposition.level_shifts, 3, 1),
        (portfolio.intermittent_trade_forecast, 3, 1),
        (smoothing.hw_daily_forecast, 3, 1),
        (smoothing.hw_fit_forecast, 1, 1),
    ],
)
def test_input_is_scanned_once_and_models_are_fitted_once(
    spark, odd_dir, query, shuffles, python_steps
):
    plan = get_physical_plan(query(spark, odd_dir))
    node_types = (
        "FileScan",
        "Exchange",
        "ArrowEvalPython",
        "BatchEvalPython",
        "Join",
        "Cartesian",
    )
    assert [plan.count(node) for node in node_types] == [
        1,
        shuffles,
        python_steps,
        0,
        0,
        0,
    ]


def test_range_and_key_filters_are_pushed_down_through_fit(spark, odd_dir, capsys):
    smoothing.hw_daily_forecast(spark, odd_dir).filter("series_key = 'hot'").explain(
        "formatted"
    )
    lines = capsys.readouterr().out.splitlines()
    scan_details = dict(line.split(": ", 1) for line in lines if ": " in line)
    for predicate in (
        "GreaterThanOrEqual(acpt_date",
        "LessThan(acpt_date",
        "EqualTo(series_key,hot)",
    ):
        assert predicate in scan_details["PushedFilters"]
    assert scan_details["ReadSchema"].count(":") == 4


def test_unrequested_keys_are_dropped_before_any_shuffle(spark, odd_dir):
    plan = get_physical_plan(delivery.training_window(spark, odd_dir))
    join_to_scan_plan = plan[
        plan.index("LeftSemi") : plan.index("FileScan parquet [decl_id")
    ]
    assert join_to_scan_plan and "Exchange" not in join_to_scan_plan


def test_requests_are_validated_once_and_history_is_scanned_once(
    spark, odd_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        requests, "store", lambda df, _: plans.append(get_physical_plan(df)) or df
    )
    delivery.serve_forecast_requests(spark, odd_dir)
    patterns = ("FileScan parquet [decl_id", "season_len", "Exchange hashpartitioning")
    assert [plans[0].count(pattern) for pattern in patterns] == [1, 0, 6]
    assert "0001-01-01 00:00:00" not in plans[0]


def test_seasonal_adjustment_sorts_observed_and_filled_days_once_each(spark, odd_dir):
    assert (
        get_physical_plan(decomposition.seasonal_adjustment(spark, odd_dir)).count(
            "Sort ["
        )
        == 2
    )


def test_top_growth_keys_applies_partial_group_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        portfolio.top_growth_keys(spark, odd_dir)
    )


def test_kernels_unpickle_without_package_installed():
    pickled_kernels = cloudpickle.dumps(
        [kernels.smoothing.fit.func, kernels.arma_fit.search.func]
    )
    script = "import pickle, sys; sys.modules['forecastframe'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_kernels, check=True)


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_run_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert workspace.new_run_folder(cluster_session, "fit").startswith(
        "hdfs:///shared/fit-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_run_folder(make_stub_session("yarn", None), "fit")
    assert workspace.new_run_folder(make_stub_session("local[2]", None), "fit")
