"""Small synthetic customs tables for tests, including edge cases and malformed rows."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_DATE = datetime(2018, 1, 1)
FEED_START = datetime(2018, 6, 27)
NAN, INF = math.nan, math.inf

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_NUMBER = pa.float64()
_NUMBERS = pa.list_(pa.float64())
SCHEMAS = {
    "declarations": dict(
        decl_id=_ID,
        acpt_date=_TIME,
        series_key=_TEXT,
        dclr_usd_prc=_TEXT,
        office_code=_TEXT,
        trader_id=_ID,
        goods_desc=_TEXT,
        received_at=_TIME,
    ),
    "extract_lines": dict(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "series_catalog": dict(series_key=_TEXT, goods_group=_TEXT),
    "series_vectors": dict(
        series_id=_ID,
        step_unit=_TEXT,
        start_date=pa.date32(),
        season_len=_INT,
        vals=_NUMBERS,
    ),
    "hw_settings": dict(
        setting_id=_ID,
        series_id=_ID,
        model_type=_TEXT,
        season_len=_INT,
        alpha=_NUMBER,
        beta=_NUMBER,
        gamma=_NUMBER,
    ),
    "arima_settings": dict(
        spec_id=_ID, series_id=_ID, d=_INT, intercept=_NUMBER, ar=_NUMBERS, ma=_NUMBERS
    ),
    "forecast_requests": dict(
        request_id=_ID,
        series_key=_TEXT,
        model_name=_TEXT,
        model_type=_TEXT,
        season_len=_INT,
        horizon=_INT,
        start_time=_TIME,
        end_time=_TIME,
    ),
    "terminal_readings": dict(
        terminal_id=_ID, read_at=_TIME, usd_amount=_NUMBER, received_at=_TIME
    ),
    "events": dict(ts=_TIME, user_id=_ID, event_type=_TEXT, value=_NUMBER),
    "orders": dict(o_orderdate=_TIME, o_orderpriority=_TEXT, o_totalprice=_NUMBER),
    "lineitem": dict(l_shipdate=_TIME, l_suppkey=_ID, l_extendedprice=_NUMBER),
}

WEEKLY_PROFILES = (
    (1.1, 1.1, 1.1, 1.1, 1.2, 0.8, 0.6),
    (1.6, 1.1, 0.9, 0.9, 0.9, 0.8, 0.8),
    (0.8, 0.8, 0.9, 0.9, 1.1, 1.3, 1.2),
    (0.8, 1.0, 1.4, 1.3, 0.9, 0.8, 0.8),
)
# Active days for each trade lane, as offsets from START_DATE.
LANE_DAYS = {
    "hot": range(-4, 212),
    "": range(212),
    " padded ": range(3, 200),
    'comma, "quote"': [day for day in range(212) if day % 7 < 5],
    "Süd-부두": [*range(40), *range(75, 212)],
    "line\nbreak\\": range(20, 205),
    "HOT": range(150),
    "exactly two weeks": (100, 113),
    "thirteen days": (*range(168, 181), 190),
    "nine days": range(50, 59),
    "single": (10,),
    "july only": range(181, 212),
    "with zero": range(212),
    "sunk late": range(120, 212),
    "saved late": range(160, 172),
    None: range(0, 212, 5),
}
LEVEL_SHIFT_DAYS = {"": 185, " padded ": 90}
INVALID_PRICES = (
    None,
    "",
    "  ",
    "N/A",
    "1,234.50",
    "NaN",
    "-Infinity",
    "1e999",
    "1d",
    "0x1p3",
)
EDGE_CASE_PRICES = (
    " 12.5 ",
    "+7",
    "1.5E+2",
    ".5",
    "5.",
    "\t3",
    "4\n",
    "１２",
    "1e-999",
)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write every table to ``output_dir`` with its rows shuffled."""
    for table_name, rows in build_tables().items():
        write_table(
            output_dir / f"{table_name}.parquet", table_name, [] if empty else rows
        )
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_lanes(output_dir: Path, **lanes: dict[int, float]) -> str:
    """Write one lane in goods group G per keyword, given totals keyed by days since START_DATE."""
    totals = [
        (key, START_DATE + timedelta(day), total)
        for key, daily_totals in lanes.items()
        for day, total in daily_totals.items()
    ]
    rows = [
        (i, ts, key, str(total), "X", None, None, ts)
        for i, (key, ts, total) in enumerate(totals)
    ]
    write_table(output_dir / "declarations.parquet", "declarations", rows)
    write_table(
        output_dir / "series_catalog.parquet",
        "series_catalog",
        [(key, "G") for key in lanes],
    )
    return str(output_dir)


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    vectors = _vectors(rng)
    tables = {
        "declarations": _generate_declarations(rng),
        "extract_lines": _generate_extract_lines(rng),
        "series_catalog": [
            *((key, "G1") for key in ("hot", "", "HOT", "nine days", "never trades")),
            *((key, "G2") for key in (" padded ", "Süd-부두", "with zero")),
            ("sunk late", None),
        ],
        "series_vectors": vectors,
        "hw_settings": _generate_hw_settings(len(vectors)),
        "arima_settings": _generate_arima_settings(len(vectors)),
        "forecast_requests": _generate_requests(),
        "terminal_readings": _generate_readings(rng),
        "events": _generate_dated_rows(
            rng, datetime(2023, 12, 31), 32, [1, 2, 3, None], ["a", "A", "", None]
        ),
        "orders": _generate_dated_rows(
            rng, datetime(1994, 12, 1), 2480, ["high", "low", "", None]
        ),
        "lineitem": _generate_dated_rows(
            rng, datetime(1994, 12, 1), 2620, [1, 2, None]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_declarations(rng: random.Random) -> list[tuple]:
    rows = []

    def add_declaration(
        key: str | None, day: float | None, price: str | None, delay: float = 0.01
    ) -> None:
        accepted_at = None if day is None else START_DATE + timedelta(day)
        received_at = START_DATE + timedelta(min(max(day or 0, 0), 212) + delay)
        office = rng.choice(["A", "a", "", None])
        trader = rng.choice([*range(30), None])
        rows.append((accepted_at, key, price, office, trader, None, received_at))

    for lane_index, (key, days) in enumerate(LANE_DAYS.items()):
        for day in days:
            level = (100 + day) * WEEKLY_PROFILES[lane_index % 4][day % 7]
            level *= 3 if day > LEVEL_SHIFT_DAYS.get(key, INF) else 1
            for _ in range(5 if key == "hot" else 1):
                price = (
                    level * rng.uniform(0.9, 1.1) * (4 if rng.random() < 0.01 else 1)
                )
                delay = (
                    rng.uniform(1, 30)
                    if lane_index < 4 and rng.random() < 0.1
                    else 0.01
                )
                add_declaration(
                    key, day + rng.randrange(24) / 24, f"{price:.2f}", delay
                )
    for price in (*INVALID_PRICES, *EDGE_CASE_PRICES):
        add_declaration("HOT", 30, price)
    for day in (None, -17532, 22700, -1e-9, 181 - 1e-9, 69 + 2.5 / 24, 69 + 7 / 24):
        add_declaration("hot", day, "10")
    add_declaration("no price", 5, "unknown")
    add_declaration("hot", 50, "20", delay=3)
    add_declaration("with zero", 60, "-1000")
    add_declaration("single", 10, "0")
    add_declaration("sunk late", 170, "-9000", delay=20)
    add_declaration("saved late", 175, "250", delay=20)
    rows = _add_row_ids(rows)
    return rows + rng.choices(rows, k=60) + [rows[-1]] * 5


def _generate_extract_lines(rng: random.Random) -> list[tuple]:
    days_by_file = {"first half.csv": range(-2, 100), "second=half.csv": range(98, 184)}
    end_day_by_key = {
        "plain": 184,
        '"a, ""b"""': 184,
        " 부두 ": 150,
        "brief": 5,
        "twelve": 12,
        "signed": 60,
    }
    # Deliberately malformed synthetic lines, plus a few unusual but valid ones.
    edge_case_lines = [
        "",
        "2018-03",
        "2018-03-01,cut",
        '2018-03-01,cut,"12',
        '2018-03-01,st"ray,1',
        "2018-03-01,extra,1,checked",
        "2018-03-01;wrong;1",
        "2018-02-30,impossible,1",
        "2018-03-01 25:00:00,impossible,1",
        "01/03/2018,foreign,1",
        "2018-3-1,short,1",
        "2018-03-01,,1",
        '2018-03-01,"",1',
        '"2018-03-11 02:30:00","plain"," 1e2 "',
        '2018-03-01,plain,"1,234.50"',
        "2018-03-01,back\\slash,",
        "2018-03-01,#hash,NaN",
        "2018-01-20 23:59:59,signed,-5",
    ]
    rows = []
    for file_name, days in days_by_file.items():
        lines = ["ACPT_DATE,key,DCLR_USD_PRC", *edge_case_lines]
        for key, end_day in end_day_by_key.items():
            for day in days:
                if day < end_day and day % 11 != 5:
                    price = (
                        (200 + day)
                        * WEEKLY_PROFILES[0][day % 7]
                        * rng.uniform(0.9, 1.1)
                    )
                    lines.append(
                        f"{START_DATE + timedelta(day):%Y-%m-%d},{key},{price:.2f}"
                    )
        rows += [(file_name, line) for line in lines]
    return _add_row_ids(rows)


def _vectors(rng: random.Random) -> list[tuple]:
    def generate_seasonal(count: int, period: int, level: float = 100) -> list[float]:
        seasonality = [10 * math.sin(2 * math.pi * t / period) for t in range(count)]
        return [level + t / 3 + seasonality[t] + rng.gauss(0, 1) for t in range(count)]

    def cumsum(values: list[float]) -> list[float]:
        return [sum(values[: t + 1]) for t in range(len(values))]

    noise = [rng.gauss(0, 1) for _ in range(120)]
    series = [
        (7, generate_seasonal(100, 7)),
        (12, generate_seasonal(61, 12)),
        (4, generate_seasonal(8, 4)),
        (4, generate_seasonal(400, 4)),
        (7, generate_seasonal(40, 4, level=0)),
        (1, generate_seasonal(10, 3)),
        (4, [50 + value for value in noise]),
        (7, [500 + value for value in cumsum(noise)]),
        (12, cumsum(cumsum([1 + value for value in noise]))),
        (7, [5.0] * 30),
        (4, [0.0] * 20),
        (4, [3 + t / 10 for t in range(24)]),
        (7, [float(t * t) for t in range(1, 40)]),
        (1, [3.0, 2.0, 2.0, 2.0, 2.0, 2.0]),
        (7, generate_seasonal(13, 7)),
        (7, generate_seasonal(9, 7)),
        (7, [1.0]),
        (7, []),
        (7, None),
        (None, generate_seasonal(30, 7)),
        (0, generate_seasonal(11, 7)),
        (2**31 - 1, generate_seasonal(30, 7)),
        *(
            (4, [*generate_seasonal(20, 4), gap, 100.0])
            for gap in (None, NAN, INF, -INF)
        ),
    ]
    units = ("day", "month", "quarter", "Day", None)
    start_dates = (date(2016, 1, 31), date(2015, 11, 30), None)
    return _add_row_ids(
        [(units[i % 5], start_dates[i % 3], *row) for i, row in enumerate(series)]
    )


def _generate_hw_settings(n_series: int) -> list[tuple]:
    valid_settings = [
        ("additive", 7, 0.3, 0.1, 0.1),
        ("ADDITIVE", 4, 1.0, 0.0, 1.0),
        ("Multiplicative", 4, 0.5, 0.2, 0.3),
    ]
    invalid_settings = [
        (" additive", 7, 0.3, 0.1, 0.1),
        ("additive\n", 7, 0.3, 0.1, 0.1),
        (None, 7, 0.3, 0.1, 0.1),
        *(
            ("additive", period, 0.3, 0.1, 0.1)
            for period in (None, 0, -7, 365, 2**31 - 1)
        ),
        *(("additive", 7, 0.3, weight, 0.1) for weight in (None, NAN, -0.1, 1.1)),
    ]
    rows = [
        (series_id, *setting)
        for series_id in (*range(n_series), None, 999)
        for setting in valid_settings
    ]
    # With alpha 0, the level of series 13 decreases by exactly 1 per step until it reaches 0.
    zero_division_row = (13, "multiplicative", 1, 0.0, 0.0, 0.5)
    return _add_row_ids(
        [
            *rows,
            *((0, *setting) for setting in invalid_settings + valid_settings * 9),
            zero_division_row,
        ]
    )


def _generate_arima_settings(n_series: int) -> list[tuple]:
    valid_models = [
        (0, 1.0, [0.5], []),
        (1, None, None, [0.5, -0.2]),
        (1, 0.0, [], None),
        (2, 0.1, [0.3, 0.1, -0.1, 0.05, 0.02], [0.4, 0.2, 0.1, -0.1, 0.05]),
    ]
    invalid_models = [
        *((d, 1.0, [0.5], []) for d in (None, -1, 3, 2**31 - 1)),
        (1, NAN, [], []),
        (1, None, [None], []),
        (1, None, [], [0.1, INF]),
    ]
    rows = [
        (series_id, *model)
        for series_id in (*range(n_series), None, 999)
        for model in valid_models
    ]
    return _add_row_ids(
        [*rows, *((0, *model) for model in invalid_models + valid_models * 12)]
    )


def _generate_requests() -> list[tuple]:
    june_end = datetime(2018, 6, 30)
    intraday_ts = datetime(2018, 3, 11, 1, 58, 30, 700000)
    weekly_hw = ("holtwinters", "Multiplicative", 7)
    auto_arima = ("arima", None, None)
    rows = [
        (key, *model, 9, START_DATE, june_end)
        for key in (
            "hot",
            "",
            "HOT",
            "with zero",
            "thirteen days",
            "single",
            "unknown",
            None,
        )
        for model in (weekly_hw, auto_arima)
    ]
    rows += [
        ("hot", "holtwinters", "additive", 4 + n, 1 + n, intraday_ts, june_end)
        for n in range(8)
    ]
    rows += [
        ("hot", *weekly_hw, 31, datetime(2017, 12, 1, 9), intraday_ts),
        ("hot", "arima", "nonsense", -1, 92, intraday_ts, datetime(2018, 9, 1, 23)),
        ("hot", *weekly_hw, 3, intraday_ts, datetime(2018, 3, 11)),
        ("hot", *weekly_hw, 3, june_end, START_DATE),
        ("hot", *weekly_hw, 3, None, june_end),
        ("hot", *weekly_hw, 3, START_DATE, None),
        *(
            ("hot", *weekly_hw, horizon, START_DATE, june_end)
            for horizon in (None, 0, -1)
        ),
        *(
            ("hot", model_name, "additive", 7, 3, START_DATE, june_end)
            for model_name in (None, "ARIMA")
        ),
        *(
            ("hot", "holtwinters", model_type, 7, 3, START_DATE, june_end)
            for model_type in (None, "additive ")
        ),
        *(
            ("hot", "holtwinters", "additive", period, 3, START_DATE, june_end)
            for period in (None, 0, 2**31 - 1)
        ),
    ]
    rows = _add_row_ids(rows)
    return rows + rows[::5]


def _generate_readings(rng: random.Random) -> list[tuple]:
    slots_by_terminal = {
        1: range(-3, 1155),
        2: range(300, 876),
        3: range(300, 875),
        4: range(7, 8),
    }
    rows = []
    for terminal, slots in slots_by_terminal.items():
        for slot in slots:
            if slot not in (slots[0], slots[-1]) and (
                rng.random() < 0.1 or 400 < slot < 430
            ):
                continue
            amount = 100 + 50 * math.sin(slot * math.pi / 144) + rng.gauss(0, 3)
            amount += 300 * (slot % 97 == 0)
            read_at = FEED_START + timedelta(
                seconds=300 * slot + rng.choice([0, 0, 0.5, 299])
            )
            delay = timedelta(minutes=rng.choice([1] * 9 + [2000]))
            rows.append((terminal, read_at, amount, read_at + delay))
    restated_rows = [
        (t, read_at, amount + 1, received_at)
        for t, read_at, amount, received_at in rng.sample(rows, 30)
    ]
    invalid_amount_rows = [
        (t, FEED_START, value, FEED_START) for t in (2, 5) for value in (None, NAN, INF)
    ]
    invalid_time_rows = [
        (1, read_at, 1.0, FEED_START) for read_at in (None, datetime(1970, 1, 1))
    ]
    boundary_rows = [
        (6, FEED_START + timedelta(seconds=second), 0.0, FEED_START)
        for second in (0, 900, 1800.5)
    ]
    return (
        rows
        + rng.sample(rows, 30)
        + restated_rows
        + invalid_amount_rows
        + invalid_time_rows
        + boundary_rows
    )


def _generate_dated_rows(
    rng: random.Random, start: datetime, days: int, *key_choices: list
) -> list[tuple]:
    rows = [
        (
            start + timedelta(hours=rng.randrange(24 * days)),
            *map(rng.choice, key_choices),
            rng.choice([None, NAN, INF]) if i % 20 == 0 else rng.uniform(50, 99),
        )
        for i in range(400)
    ]
    return rows + rows[:20]
