"""Batched Levenberg-Marquardt optimization for many small, independent problems."""

from collections.abc import Callable

import numpy as np

from panelcast.kernels import polynomials as poly

Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
"""Maps points (one per column) and problem indices to losses, gradients and approximate Hessians."""

_MAX_STEP_SIZE = 1.0
_WORK_BUFFER_BYTES = 30_000_000


def minimize(
    objective: Objective,
    x0: np.ndarray,
    tolerance: np.ndarray,
    max_steps: int,
    initial_damping: float | np.ndarray = 0.3,
    n_secants: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize each problem's loss until the improvement per step falls below ``tolerance``.

    The approximate Hessian is refined with BFGS updates from the last ``n_secants`` steps. A
    non-finite loss marks a point as infeasible. No result is worse than its column of ``x0``.
    Returns the best points and, for each, whether it converged within ``max_steps``.
    """
    _retain_heap_memory()
    best_x, active, identity = (
        x0.copy(),
        np.arange(x0.shape[1]),
        np.eye(len(x0))[:, :, None],
    )
    loss, grad, gram = objective(best_x, active)
    hessian, secants = gram, []
    damping, reduction = np.full(len(active), initial_damping), np.full(
        len(active), np.inf
    )
    for _ in range(max_steps):
        step = -poly.solve(hessian + damping * identity, grad[:, None])[0][:, 0]
        predicted_reduction = -sum(step * grad)
        is_active = (
            np.maximum(
                np.minimum(reduction, 100 * predicted_reduction), predicted_reduction
            )
            > tolerance[active]
        )
        active, loss, grad, gram, hessian, damping, reduction, step, *secants = (
            array.compress(is_active, axis=-1)
            for array in (
                active,
                loss,
                grad,
                gram,
                hessian,
                damping,
                reduction,
                step,
                *secants,
            )
        )
        if not len(active):
            break
        step *= np.minimum(1, _MAX_STEP_SIZE / np.abs(step).max(axis=0))
        trial_x = best_x.take(active, axis=1) + step
        new_loss, new_grad, new_gram = objective(trial_x, active)
        secants = [*secants, np.array([step, new_grad - grad])][-n_secants:]
        accepted = (new_loss < loss) & np.isfinite(new_gram).all(axis=(0, 1))
        model_change = sum(step * (grad + sum(hessian * step[:, None]) / 2))
        new_damping = damping * np.maximum(
            0.2, 1 - (2 * (new_loss - loss) / model_change - 1) ** 3
        )
        damping = np.where(accepted, new_damping, np.maximum(4 * damping, 0.01))
        reduction, loss = np.where(accepted, loss - new_loss, reduction), np.where(
            accepted, new_loss, loss
        )
        grad, gram = np.where(accepted, new_grad, grad), np.where(
            accepted, new_gram, gram
        )
        best_x[:, active[accepted]], hessian = (
            trial_x[:, accepted],
            gram + 1e-4 * identity,
        )
        for secant_pair in secants:
            _bfgs_update(hessian, *secant_pair)
    return best_x, ~np.isin(np.arange(x0.shape[1]), active)


def _retain_heap_memory() -> None:
    """Allocate and free a large buffer so iterations reuse heap memory instead of page faulting.

    glibc retains up to twice the size of the largest freed block under 32 MB.
    """
    np.empty(_WORK_BUFFER_BYTES, np.uint8)


def _bfgs_update(hessian: np.ndarray, step: np.ndarray, grad_diff: np.ndarray) -> None:
    """Apply a damped BFGS update in place, adding curvature the estimate misses near a boundary."""
    predicted_diff = sum(hessian * step[:, None])
    grad_diff = np.where(np.isfinite(grad_diff), grad_diff, predicted_diff)
    model_curv = sum(step * predicted_diff)
    observed_curv = sum(step * grad_diff)
    theta = np.where(
        observed_curv < 0.2 * model_curv,
        0.8 * model_curv / (model_curv - observed_curv),
        1,
    )
    grad_diff = predicted_diff + theta * (grad_diff - predicted_diff)
    hessian += grad_diff[:, None] * (grad_diff / sum(step * grad_diff))
    hessian -= predicted_diff[:, None] * (predicted_diff / model_curv)
