"""Test that streams match the single-batch result regardless of order, batching or failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from forecastframe import HoltWinters
from forecastframe.streaming import drift
from tests.made_up_tables import write_table
from tests.support import KEY, assert_same_rows, make_df, to_tuples


class FileStreamSource:
    """A Parquet directory read as a stream, one file per micro-batch."""

    def __init__(self, base_dir: Path, template_df):
        self.path = str(base_dir / "inbox")
        Path(self.path).mkdir(parents=True)
        reader = template_df.sparkSession.readStream.schema(template_df.schema).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(self.path)

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path)


def test_model_versions_are_independent_of_batching_order_and_invalid_arrival_time(
    spark, tmp_path
):
    rows = [
        (key, pos, (10.0 + pos % 2) * (5 if key == "jumps" and pos > 22 else 1), pos)
        for key in ("steady", "jumps")
        for pos in range(35)
    ]
    rows.append(("steady", 3, 1.0, 22_000))
    input_df = make_df(
        spark, rows, "key STRING, pos INT, value DOUBLE, arrival_pos INT"
    )
    policy = drift.DriftPolicy(checks=range(20, 50, 10), lifetime=15)

    def run_refit_job(name, *batch_filters):
        source = FileStreamSource(tmp_path / name, input_df)
        for batch_filter in batch_filters:
            source.deliver(input_df.filter(batch_filter))
        model = HoltWinters("additive", 2)
        job = drift.refit_on_drift(
            source.stream, KEY, f"{tmp_path}/{name}", model, policy
        )
        return job.catch_up()

    single_batch_df = run_refit_job("at once", "true")
    assert sorted(
        to_tuples(single_batch_df.select("key", "version", "trained_through", "reason"))
    ) == [
        ("jumps", 1, 20, "new"),
        ("jumps", 2, 30, "drift"),
        ("steady", 1, 20, "new"),
        ("steady", 2, 30, "expired"),
    ]
    assert_same_rows(
        run_refit_job("in turn", "pos < 9", "pos BETWEEN 9 AND 27", "pos > 27"),
        single_batch_df,
    )
    assert_same_rows(
        run_refit_job(
            "shuffled", "pos % 4 = 1 OR pos > 24", "pos % 4 != 1 AND pos < 25"
        ),
        single_batch_df,
    )
