"""Tests for the batch job, its CLI, the text sink and argument validation."""

import csv
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from forecastframe import (
    Arima,
    CsvLayout,
    HoltWinters,
    Predictor,
    TimeIndex,
    run_forecast_job,
)
from forecastframe.__main__ import main
from forecastframe.jobs import requests
from forecastframe.jobs.run_audit import audit_run
from forecastframe.plans import customs, delivery, portfolio, upkeep
from forecastframe.sources import csv_files, text_sink
from forecastframe.sources.tables import read_table
from tests.made_up_tables import write_tables
from tests.support import (
    KEY,
    assert_same_rows,
    close,
    column,
    make_df,
    index_by_key,
    make_series_df,
    to_tuples,
)

JANUARY_RANGE = {"start": "2024-01-01", "end": "2024-01-28"}
WEEKLY_PATTERN = [10, 12, 11, 13, 15, 6, 5]
RUN_TIMESTAMP = datetime(2024, 2, 1, 15, 4, 5)


def read_output_lines(folder: str) -> list[str]:
    return [
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def make_daily_lines(template: str) -> list[str]:
    return [
        template.format(date(2024, 1, 1) + timedelta(day), WEEKLY_PATTERN[day % 7])
        for day in range(28)
    ]


def test_job_writes_forecasts_statuses_and_rejected_lines(spark, tmp_path):
    # The last four lines are intentionally invalid.
    edge_cases = [
        "2024-01-05,brief,3",
        "2024-01-05,unpriced,N/A",
        "2023-01-05,outside,1",
    ]
    edge_cases += ["", "2024-01-05,a", "soon,a,1", "2024-01-05,,1"]
    lines = [
        "\ufeffACPT_DATE,key,DCLR_USD_PRC",
        *make_daily_lines("{},a,{}"),
        *edge_cases,
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    run = run_forecast_job(
        spark,
        f"{tmp_path}/in.csv",
        f"{tmp_path}/out_",
        **JANUARY_RANGE,
        horizon=7,
        keep_rejected=True,
        run_time=RUN_TIMESTAMP,
    )
    assert run.folder == f"{tmp_path}/out_2024-02-01 15-04-05"
    forecast_rows = list(csv.reader(read_output_lines(f"{run.folder}/forecasts")))
    assert forecast_rows[0][:3] == ["a", "1", "2024-01-29"]
    assert close([float(fields[3]) for fields in forecast_rows], WEEKLY_PATTERN)
    statuses_df = spark.read.parquet(f"{run.folder}/models").select(
        "series_key", "status"
    )
    assert dict(to_tuples(statuses_df)) == {"a": "ok"} | dict.fromkeys(
        ["brief", "unpriced", "outside"], "too_short"
    )
    assert run.rejected_lines == {
        "blank": 1,
        "empty_key": 1,
        "malformed": 1,
        "bad_time": 1,
    }
    audit_run(run)
    assert sorted(to_tuples(spark.read.parquet(f"{run.folder}/audit"))) == [
        ("", "rejected", 4, 0, 0, 0, 0, 0, 0),
        ("a", "ok", 28, 0, 0, 28, 0, 0, 7),
        ("brief", "too_short", 1, 0, 0, 1, 0, 0, 0),
        ("outside", "too_short", 1, 1, 0, 0, 0, 0, 0),
        ("unpriced", "too_short", 1, 0, 1, 0, 0, 0, 0),
    ]
    assert sorted(to_tuples(spark.read.parquet(f"{run.folder}/rejected"))) == [
        ("in.csv", "", "blank"),
        ("in.csv", "2024-01-05,,1", "empty_key"),
        ("in.csv", "2024-01-05,a", "malformed"),
        ("in.csv", "soon,a,1", "bad_time"),
    ]


def test_cli_resolves_columns_by_name(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        "\n".join(["usd,note,day,lane", *make_daily_lines("{1},,{0},a")])
    )
    column_options = "--time-col day --key-col lane --value-col usd"
    options = f"--start 2024-01-01 --end 2024-01-28 --horizon 7 --values-only {column_options}"
    main([f"{tmp_path}/in.csv", f"{tmp_path}/out_", *options.split()])
    folder, *summary = capsys.readouterr().out.splitlines()
    assert summary == ["ok: 1", "rejected lines: 0"]
    assert close(
        [float(line) for line in read_output_lines(f"{folder}/forecasts")],
        WEEKLY_PATTERN,
    )


def test_iso_timestamps_are_parsed_as_utc_only_when_enabled(spark, tmp_path):
    # This hour falls in a DST gap in the session time zone.
    time_suffixes = [
        "T02:30",
        " 02:30:00.0",
        "T02:30:00.000Z",
        "T11:30:00+09:00",
        "T01:00-0130",
        "T03:30+01",
    ]
    timestamps = [
        f"2018-03-11{suffix}"
        for suffix in (*time_suffixes, "T25:00", "T02:30+9", "T02:30 CET")
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["ACPT_DATE,key,DCLR_USD_PRC", *(f"{t},a,1" for t in timestamps)])
    )
    assert csv_files.get_valid_observations(
        csv_files.read_csv(spark, str(tmp_path))
    ).isEmpty()
    parsed_df = csv_files.read_csv(spark, str(tmp_path), CsvLayout(time_format="iso"))
    expected = [(datetime(2018, 3, 11, 2, 30), None)] * len(time_suffixes) + [
        (None, "bad_time")
    ] * 3
    assert to_tuples(parsed_df.select("ts", "reason")) == expected


def test_read_csv_preserves_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "März 100%+.csv").write_text(
        "ACPT_DATE,key,DCLR_USD_PRC\n2024-01-01,a,1\n"
    )
    assert (
        csv_files.read_csv(spark, str(tmp_path)).first().file_name == "März 100%+.csv"
    )


def test_read_csv_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("ACPT_DATE,key,DCLR_USD_PRC\n2024-01-01,a,1\n")
    with pytest.raises(ValueError, match="no header line"):
        csv_files.read_csv(spark, str(tmp_path), CsvLayout(value="price"))


def test_text_sink_round_trip_is_lossless(spark, tmp_path):
    keys = ["", " ", " a ", "a,b", '"', '""', 'a"b', "a\\", '\\"']
    keys += ["a\nb", "a\r\nb", "#a", "null", "부두", 'a\0"b']
    rows = [(key, step, 1e-7 / 3 * 10.0**step) for key in keys for step in (30, 2, 1)]
    forecasts_df = make_df(spark, rows, "key STRING, step INT, forecast DOUBLE")
    text_sink.write_forecasts(forecasts_df, KEY, f"{tmp_path}/lines")
    reloaded_df = text_sink.read_forecasts(
        spark, f"{tmp_path}/lines", forecasts_df.schema
    )
    assert sorted(to_tuples(reloaded_df)) == sorted(rows)

    text_sink.write_forecasts(forecasts_df, KEY, f"{tmp_path}/values", values_only=True)
    expected_values = [value for _, _, value in sorted(rows)]
    assert [
        float(line) for line in read_output_lines(f"{tmp_path}/values")
    ] == expected_values


def test_timestamped_folder_adds_suffix_on_collision(spark, tmp_path):
    existing_folder = text_sink.get_timestamped_folder(
        spark, f"{tmp_path}/run_", RUN_TIMESTAMP
    )
    Path(existing_folder).mkdir()
    assert (
        text_sink.get_timestamped_folder(spark, f"{tmp_path}/run_", RUN_TIMESTAMP)
        == f"{existing_folder}_2"
    )


def test_saved_model_forecasts_match_fresh_fit(spark, odd_dir, tmp_path):
    declarations_df = read_table(spark, odd_dir, "declarations")
    predictor = Predictor(
        declarations_df,
        customs.LANE_KEYS,
        "acpt_date",
        "dclr_usd_prc",
        customs.TRAINING_INDEX,
        edges="hold",
    )
    for name, model in (("smoothing", HoltWinters()), ("arima", Arima((1, 1, 1)))):
        predictor.fit(model).write.parquet(f"{tmp_path}/{name}")
        saved_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(to_tuples(saved_df.select("status", "last_pos"))) == {("ok", 180)}
        assert_same_rows(
            predictor.predict(model, 9, fitted=saved_df), predictor.predict(model, 9)
        )


@pytest.mark.parametrize("model", [HoltWinters(), Arima()])
def test_forecast_returns_no_rows_for_zero_horizon_or_past_steps(spark, model):
    requests_df = model.fit(make_series_df(spark, a=WEEKLY_PATTERN * 3)).selectExpr(
        "*", "stack(3, 2, 20, 0, 20, 2, 15) AS (horizon, origin)"
    )
    assert column(model.forecast(requests_df, "horizon", "origin"), "pos") == [21, 22]


@pytest.mark.parametrize(
    "query",
    [
        delivery.csv_source,
        delivery.forecast_job_arima,
        delivery.predict_holt_winters,
        delivery.serve_forecast_requests,
        portfolio.weekly_profile_clusters,
        portfolio.pooled_autoregression,
        upkeep.daily_totals_upsert,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, empty=True)).isEmpty()


def test_every_request_has_forecast_or_failure_status(spark, odd_dir, tmp_path):
    requests_df = read_table(spark, odd_dir, "forecast_requests").selectExpr(
        "*", "season_len AS period"
    )
    load_history = partial(customs.lane_totals, spark, odd_dir)
    result = requests.serve_requests(requests_df, load_history, f"{tmp_path}/outcomes")
    failures_by_id = index_by_key(result.unanswered, "request_id")
    served_ids = {row.request_id for row in result.forecasts.collect()}
    assert sorted([*served_ids, *failures_by_id]) == sorted(
        {row.request_id for row in requests_df.collect()}
    )
    assert {row.status for row in failures_by_id.values()} == {
        *(
            "bad_key",
            "bad_model_name",
            "bad_model_type",
            "bad_period",
            "bad_horizon",
            "bad_range",
        ),
        *("too_short", "non_positive"),
    }


def test_rejected_requests_are_stored_unmodified(spark, odd_dir, tmp_path):
    statuses_df = delivery.validate_forecast_requests(
        spark, odd_dir, f"{tmp_path}/refused"
    )
    requests_df = (
        read_table(spark, odd_dir, "forecast_requests").distinct().drop("season_len")
    )
    expected_df = requests_df.join(statuses_df.filter("status != 'ok'"), "request_id")
    assert not expected_df.isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused").select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"model_name": "ARIMA"},
        {"model_type": "damped"},
        {"period": 0},
        {"horizon": 0},
        {"horizon": 1.5},
        {"end": "2023-12-31 23:59"},
        {"start": "someday"},
        {"start": None},
        {"step": "0 days"},
        {"agg": "median"},
    ],
    ids=str,
)
def test_job_rejects_invalid_arguments_before_using_spark(fault):
    with pytest.raises(ValueError):
        run_forecast_job(None, "input", "output", **JANUARY_RANGE | fault)


def make_predictor(keys=KEY, **options) -> Predictor:
    return Predictor(
        None, keys, "time", "measure", TimeIndex.between(**JANUARY_RANGE), **options
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda: make_predictor(fill="spline"),
        lambda: make_predictor(agg="median"),
        lambda: make_predictor(keys=["Level"]),
        lambda: make_predictor(edges="wrap"),
        lambda: make_predictor().holt_winters("additive", horizon=0, period=7),
        lambda: make_predictor().holt_winters(" additive", horizon=1, period=7),
        lambda: make_predictor().arima(horizon=-1),
        lambda: HoltWinters(weights=(0.3, 0.1, float("nan"))),
        lambda: Arima(order=(1, -1, 1)),
        lambda: CsvLayout(value="price", header=["ACPT_DATE", "key", "DCLR_USD_PRC"]),
    ],
)
def test_library_rejects_invalid_arguments_before_using_spark(call):
    with pytest.raises(ValueError):
        call()
