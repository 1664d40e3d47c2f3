"""Tests that batched fits share data and avoid redundant computation."""

import tracemalloc
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from panelcast import Sarima
from panelcast.kernels import arma
from panelcast.kernels.factored import FactoredCovariance
from panelcast.kernels.likelihood import LikelihoodBatch
from panelcast.models import fitting
from panelcast.models.stepwise import StepwiseSearch
from tests.building import make_panel
from tests.dense_gaussian import Order
from tests.test_kernels import make_holiday_counts, simulate_arma, make_fit_task


def test_large_task_list_forms_one_batch_and_shares_history_array():
    warm_start = {"params": {"p": 1}, "coefficients": [0.5, None], "loglik": None}
    work_items = [
        {
            "params": {"p": 2**53 + 1, "name": "a", "on": None},
            "starts": [warm_start, None],
        },
        {"params": {"p": None, "name": None, "on": True}, "starts": []},
        {"params": None, "starts": None},
    ] * 4000
    rows = [
        {"y": [1.0, 2.0, 3.0], "n_obs": n, "steps": 1, "work": work_items}
        for n in (1, 2)
    ]
    tasks = fitting._read_tasks(pa.RecordBatch.from_pylist(rows).slice(1))
    expected = [(item["params"] or {}, item["starts"]) for item in work_items]
    assert [(task.params, task.starts) for task in tasks] == expected
    assert list(tasks[0].history) == [1, 2]
    assert all(task.history is tasks[0].history for task in tasks)
    (bucket,) = fitting._bucket_by_length(tasks, list(np.arange(len(tasks))))
    assert len(bucket) == len(work_items)


def test_differenced_history_is_shared_by_orders_with_same_differencing():
    y = 50 + simulate_arma(60, ar=0.6)
    holiday_counts = make_holiday_counts()
    train_sets = [(y[:n], holiday_counts[: n + 3]) for n in (59, 60)]
    orders = [
        Order(p, d, 1, 0, sd, 0, s) for p, d, sd, s in product(*[(0, 1)] * 3, (3, 6))
    ]
    tasks = [
        make_fit_task(history, order._asdict(), exog)
        for history, exog in train_sets
        for order in orders
    ]
    assert LikelihoodBatch(tasks, arma.Process).data.size == 2 * 6 * 63 * 4
    unshared_tasks = [task._replace(history=task.history.copy()) for task in tasks]
    for shared_fit, unshared_fit in zip(
        *map(Sarima().kernel(), (tasks, unshared_tasks))
    ):
        assert [shared_fit.loglik, *shared_fit.forecast] == [
            unshared_fit.loglik,
            *unshared_fit.forecast,
        ]


def make_max_order_problem(
    n_tasks: int,
) -> tuple[LikelihoodBatch, np.ndarray, np.ndarray]:
    """Return (batch, coefficients, row indices) for ten-coefficient SARIMA tasks with holiday regressors."""
    task = make_fit_task(
        50 + simulate_arma(60, ar=0.6),
        Order(3, 0, 3, 2, 0, 2, 12)._asdict(),
        make_holiday_counts(),
    )
    coeffs = np.tile(np.linspace(0.3, -0.2, 10)[:, None], n_tasks)
    return LikelihoodBatch([task] * n_tasks, arma.Process), coeffs, np.arange(n_tasks)


def test_seasonal_filter_is_differentiated_only_for_its_own_coefficients(monkeypatch):
    (batch, coeffs, rows), perturbed_ar, original_gains = (
        make_max_order_problem(10),
        [],
        arma.gains,
    )

    def spy_gains(covariances, periods):
        perturbed_ar.extend(covariances.ar.T if np.iscomplexobj(covariances.ar) else [])
        return original_gains(covariances, periods)

    monkeypatch.setattr(arma, "gains", spy_gains)
    (_, gradient, _), steps = batch.local_shape(coeffs, rows), 1e-6 * np.eye(10)
    expected = (
        batch.loglik(coeffs - steps, rows) - batch.loglik(coeffs + steps, rows)
    ) / 2e-6
    np.testing.assert_allclose(gradient[:, 0], expected, rtol=1e-5)
    assert len(perturbed_ar) == (4 + 1) * len(rows)


def test_regression_gradient_peak_memory_is_bounded_relative_to_input_size(monkeypatch):
    batch, coeffs, rows = make_max_order_problem(500)
    factored = FactoredCovariance(
        batch._process(coeffs, rows), batch._columns(rows), batch.length
    )
    monkeypatch.setattr(
        "panelcast.kernels.factored.complex_step", lambda *_: 0 * coeffs
    )
    tracemalloc.start()
    try:
        factored.slope(np.ones((4, len(rows))), np.ones(len(rows)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * factored.columns.nbytes


def test_warm_start_initialization_is_vectorized_across_tasks(monkeypatch):
    y = 50 + simulate_arma(60, ar=0.6)
    params = Order(1, 0, 1)._asdict()

    def count_where_calls(n_tasks: int) -> int:
        saved_coeffs = [[0.5, ma] for ma in np.linspace(0.1, 0.3, n_tasks)]
        warm_starts = [
            [{"params": params, "coefficients": coeffs}] for coeffs in saved_coeffs
        ]
        tasks = [
            make_fit_task(y, params)._replace(starts=task_starts, search=False)
            for task_starts in warm_starts
        ]
        with monkeypatch.context() as patch:
            patch.setattr(np, "where", spy_where := Mock(wraps=np.where))
            assert [
                list(fit.coefficients) for fit in Sarima().kernel()(tasks)
            ] == saved_coeffs
        return spy_where.call_count

    assert count_where_calls(200) == count_where_calls(10)


def test_stepwise_iteration_sends_each_series_once_with_all_candidate_orders(
    spark, monkeypatch
):
    calls = []
    original_fit_lists = fitting.ArrowModel.fit_lists

    def spy_fit_lists(model, chunks_df):
        calls.append(
            chunks_df.selectExpr(
                "series_id", "stage", "size(work) AS n_orders"
            ).collect()
        )
        return original_fit_lists(model, chunks_df)

    monkeypatch.setattr(fitting.ArrowModel, "fit_lists", spy_fit_lists)
    series = make_panel(
        spark, {"A": 500 + 10 * simulate_arma(60, ar=0.5, ma=0.5)}
    ).series()
    result = StepwiseSearch("small", highest=(1, 1, 0, 0)).run(series)
    assert all(len({row[:2] for row in rows}) == len(rows) for rows in calls)
    n_orders = [row.n_orders for rows in calls for row in rows]
    assert max(n_orders) > 1 and result.candidates.count() == sum(n_orders)


def test_stepwise_search_stops_when_best_order_has_no_unvisited_neighbours(spark):
    y = 500 + simulate_arma(120, ar=0.8).cumsum().cumsum().cumsum()
    result = StepwiseSearch("tiny", highest=(1, 0, 0, 0)).run(
        make_panel(spark, {"A": y}).series()
    )
    selected_orders = result.chosen.select(
        "params.p", "params.d", "n_candidates"
    ).collect()
    assert set(map(tuple, selected_orders)) == {(1, 2, 2)}
