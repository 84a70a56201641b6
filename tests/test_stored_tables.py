"""Test idempotency and failure recovery of the batch jobs that update stored tables."""

from datetime import datetime

import pytest
from forecastframe.operators import reshape
from forecastframe.plans import upkeep
from tests.catalogue import STATEMENTS
from tests.made_up_tables import build_tables, write_table
from tests.support import (
    KEY,
    SimulatedJobFailure,
    assert_same_rows,
    run_sql,
    stop_at_commit,
)

POSITION_KEY = [*KEY, "pos"]
SUM_AGGREGATION = {"value": "sum(value)"}


@pytest.mark.parametrize(
    ("query", "last_commit"),
    [(upkeep.hw_state_roll_forward, 5), (upkeep.refresh_late_series, 6)],
)
def test_update_resumes_after_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, query, last_commit
):
    with stop_at_commit(last_commit), pytest.raises(SimulatedJobFailure):
        query(spark, odd_dir, str(tmp_path))
    resumed_df = query(spark, odd_dir, str(tmp_path))
    rerun_df = query(spark, odd_dir, str(tmp_path))
    assert sorted(rerun_df.inputFiles()) == sorted(resumed_df.inputFiles())
    assert_same_rows(rerun_df, run_sql(odd_dir, STATEMENTS[query]))


@pytest.mark.parametrize(
    ("query", "cut"),
    [
        (upkeep.daily_totals_upsert, datetime(2018, 1, 15)),
        (upkeep.refresh_late_series, datetime(2018, 7, 3)),
        (upkeep.hw_state_roll_forward, datetime(2018, 7, 15)),
    ],
)
def test_incremental_load_matches_full_recompute(spark, odd_dir, tmp_path, query, cut):
    initial_rows = [
        row for row in build_tables()["declarations"] if row[-1] < cut and row[0] % 9
    ]
    write_table(tmp_path / "declarations.parquet", "declarations", initial_rows)
    query(spark, str(tmp_path), f"{tmp_path}/job")
    assert_same_rows(
        query(spark, odd_dir, f"{tmp_path}/job"), run_sql(odd_dir, STATEMENTS[query])
    )
