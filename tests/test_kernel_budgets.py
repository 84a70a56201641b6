"""Tests that kernels limit compute and memory on large batches without changing results."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from forecastframe.kernels import arma, arma_fit, least_squares, smoothing


def make_noisy_weekly_series(*lengths: int) -> pa.Array:
    sample_normal = np.random.default_rng(0).normal
    return pa.array(
        [
            100 + np.arange(length) % 7 + sample_normal(0, 5, length)
            for length in lengths
        ]
    )


def with_settings(series: pa.Array, *settings: object) -> tuple[pa.Array, ...]:
    return series, *(pa.repeat(setting, len(series)) for setting in settings)


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_arma_derivatives_stay_within_memory_budget():
    batch = with_settings(make_noisy_weekly_series(*[190] * 170), True, 5, 5, 1)
    assert measure_peak_memory_mb(lambda: arma_fit.fit.func(*batch)) < 18


def test_arma_fit_is_independent_of_chunk_size(monkeypatch):
    batch = with_settings(make_noisy_weekly_series(*range(30, 200, 10)), True, 2, 2, 20)
    baseline = arma_fit.fit.func(*batch)
    monkeypatch.setattr(arma_fit, "CELLS_PER_SWEEP", 1)
    assert arma_fit.fit.func(*batch) == baseline


def test_invert_ma_filter_skips_leading_padding_blocks():
    rows = np.zeros((2, 3, 192))
    rows[:, :, 90:] = np.random.default_rng(0).normal(size=(2, 3, 102))
    response = arma.block_response(np.array([[0.5, -0.2], [0.9, 0.1]]), 16)
    expected = arma.invert_ma_filter(rows.copy(), response)
    rows[:, :, :64] = np.nan
    assert (arma.invert_ma_filter(rows, response, padding=90) == expected)[
        :, :, 64:
    ].all()


def assert_within_memory_budget(
    udf: Callable, batch: tuple[pa.Array, ...], megabytes: float
) -> None:
    def run_udf():
        return udf.func(iter([batch]))

    assert measure_peak_memory_mb(lambda: sum(map(len, run_udf()))) < megabytes
    full_result = pa.concat_arrays(run_udf())
    (sample_result,) = udf.func(iter([tuple(column[::97] for column in batch)]))
    assert len(full_result) == len(batch[0]) and full_result[::97] == sample_result


def test_grid_errors_stay_within_memory_budget_on_large_batch():
    batch = with_settings(make_noisy_weekly_series(*[14, 0, 20] * 1000), False, 7)
    assert_within_memory_budget(smoothing.grid_errors, batch, megabytes=15)


def test_traces_stay_within_memory_budget_on_large_batch():
    null_state = pa.scalar(None, pa.list_(pa.float64()))
    batch = with_settings(
        make_noisy_weekly_series(*[181, 0, 150] * 3300),
        True,
        7,
        [0.3, 0.1, 0.1],
        null_state,
    )
    assert_within_memory_budget(smoothing.trace, batch, megabytes=40)


def test_arma_search_does_not_retain_estimates_for_rejected_or_unevaluated_models():
    batch = with_settings(make_noisy_weekly_series(*[10] * 5000), True, 5, 5, 0.0, 1)
    assert measure_peak_memory_mb(lambda: arma_fit.search.func(*batch)) < 60


def test_smoothing_steps_reuse_aligned_error_buffer(monkeypatch):
    recorded_errors = []
    original_steps = smoothing._steps

    def spy_steps(*args):
        for t, error in original_steps(*args):
            recorded_errors.append(error)
            yield t, error

    monkeypatch.setattr(smoothing, "_steps", spy_steps)
    list(
        smoothing.grid_errors.func(
            iter([with_settings(make_noisy_weekly_series(40, 30, 20), True, 7)])
        )
    )
    (address,) = {error.ctypes.data for error in recorded_errors}
    assert len(recorded_errors) == 33 and address % 64 == 0


def test_minimise_limits_batch_size_and_applies_max_steps_per_problem():
    targets = np.linspace(1, 900, 5000)
    batch_sizes = []

    def solve_square_roots(squares, max_steps):
        def compute_moments(row_indices, points):
            batch_sizes.append(len(row_indices))
            terms = np.hstack([points**2 - squares[row_indices, None], 2 * points])
            return terms[:, :, None] * terms[:, None] + np.diag([1, 0])

        start = np.ones((len(squares), 1))
        return least_squares.minimise(
            compute_moments, start, 0 * start, 40 * start, 1e-12, max_steps
        )

    roots, _, converged = solve_square_roots(targets, 100)
    assert (
        converged.all()
        and np.allclose(roots[:, 0] ** 2, targets)
        and max(batch_sizes) < 2000
    )
    full_result = solve_square_roots(targets, 3)
    sample_result = solve_square_roots(targets[::50], 3)
    assert all(
        np.array_equal(full[::50], sample)
        for full, sample in zip(full_result, sample_result)
    )
    assert not full_result[2].all()
