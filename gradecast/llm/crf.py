"""A linear-chain conditional random field with two states, bad (0) and good (1).

Chains are concatenated into flat arrays, and each time step is vectorised across all of them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 20


class Posterior(NamedTuple):
    """Per-item P(good), with expected transition counts and log partition summed over chains."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as `features @ weights` per good item, plus the transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return forward_backward(features @ self.weights, self.transitions, offsets).good


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference on the non-empty chains `offsets[i]:offsets[i + 1]`.

    With two states, each message is a scalar (the log odds of the good state), so it cannot
    overflow regardless of chain length.
    """
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    start_idx = offsets[longest_first]
    last_idx = offsets[longest_first + 1] - 1
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    forward = scores.copy()
    backward = np.zeros(len(scores))
    for step, num_active in enumerate(active_counts[1:-1].tolist(), 1):
        current_idx = start_idx[:num_active] + step
        log_odds = forward[current_idx - 1]
        forward[current_idx] += np.logaddexp(log_odds + good_to_good, bad_to_good)
        forward[current_idx] -= np.logaddexp(log_odds + good_to_bad, bad_to_bad)
        next_idx = last_idx[:num_active] - (step - 1)
        log_odds = backward[next_idx] + scores[next_idx]
        backward[next_idx - 1] = np.logaddexp(log_odds + good_to_good, good_to_bad)
        backward[next_idx - 1] -= np.logaddexp(log_odds + bad_to_good, bad_to_bad)

    p_good = _sigmoid(forward + backward)
    non_final_idx = np.delete(np.arange(len(scores)), last_idx)
    log_odds = forward[non_final_idx]
    p_next_good = p_good[non_final_idx + 1]
    good_to_good_count = p_next_good @ _sigmoid(log_odds + good_to_good - bad_to_good)
    good_to_bad_count = (1 - p_next_good) @ _sigmoid(
        log_odds + good_to_bad - bad_to_bad
    )
    from_bad_counts = [
        (1 - p_next_good).sum() - good_to_bad_count,
        p_next_good.sum() - good_to_good_count,
    ]
    log_partition = np.logaddexp(log_odds + good_to_bad, bad_to_bad).sum()
    log_partition += np.logaddexp(forward[last_idx], 0).sum()
    return Posterior(
        p_good,
        np.array([from_bad_counts, [good_to_bad_count, good_to_good_count]]),
        log_partition,
    )


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, evidence: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the likelihood of soft labels with L2 regularisation.

    `evidence` is the log odds that the labels add in favour of each item being good. The latent
    states are marginalised out, so the model can override weak evidence. Empty input yields zero
    weights.
    """

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ params[4:]
        transitions = params[:4].reshape(2, 2)
        prior = forward_backward(scores, transitions, offsets)
        posterior = forward_backward(scores + evidence, transitions, offsets)
        grad = np.append(
            prior.transitions - posterior.transitions,
            (prior.good - posterior.good) @ features,
        )
        loss = (
            prior.log_partition
            - posterior.log_partition
            + l2_penalty * params @ params / 2
        )
        return loss, grad + l2_penalty * params

    tolerance = 1e-5 * len(offsets)
    best_params = _minimise_lbfgs(
        compute_loss_and_grad, np.zeros(4 + features.shape[1]), tolerance
    )
    return LinearChainCRF(best_params[4:], best_params[:4].reshape(2, 2))


def _minimise_lbfgs(
    loss_fn: Callable, params: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise `loss_fn` with L-BFGS. The loss must be bounded below.

    Stop when the gradient is near zero or the loss improves by at most `tolerance` over five steps.
    """
    loss, grad = loss_fn(params)
    losses, history = [loss], []
    while grad @ grad > 1e-12 and (len(losses) <= 5 or losses[-6] - loss > tolerance):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - grad) > 1e-12:
            history = [*history, (step, grad_diff)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, grad) = params + step, trial
        losses.append(loss)
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
