"""A binary linear-chain conditional random field (CRF) over hashed token features.

A tag sequence's score is the sum of its tagged tokens' feature weights, plus ``coupling`` for each adjacent tagged
pair. With two tags, this can represent any transition matrix. Sequences are concatenated, and ``linked`` indicates
whether each token belongs to the same sequence as the previous one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_SCAN_STEPS = 64
_MAX_SCORE = 30.0
_TABLE_BITS = 19


class Tagger:
    """Stores trained weights in a table indexed by feature hash. On a collision, the larger absolute weight is kept."""

    def __init__(
        self, features: np.ndarray, weights: np.ndarray, bias: float, coupling: float
    ):
        self.bias, self.coupling = bias, coupling
        by_magnitude = np.argsort(-np.abs(weights), kind="stable")
        slots, first = np.unique(
            features[by_magnitude] >> (64 - _TABLE_BITS), return_index=True
        )
        self._features = np.zeros(1 << _TABLE_BITS, np.uint64)
        self._weights = np.zeros(1 << _TABLE_BITS, np.float32)
        self._features[slots], self._weights[slots] = (
            features[by_magnitude[first]],
            weights[by_magnitude[first]],
        )

    def marginals(self, features: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of being tagged. ``features`` has one column per token."""
        slots = (features >> (64 - _TABLE_BITS)).view(np.int64)
        scores = (
            self._weights.take(slots) * (self._features.take(slots) == features)
        ).sum(axis=0, dtype=float)
        return forward_backward(scores + self.bias, self.coupling, linked)[0]


def fit(
    features: np.ndarray, tags: np.ndarray, linked: np.ndarray, penalty: float = 0.3
) -> Tagger:
    """Fit a tagger by maximising the log-likelihood minus ``penalty`` times half the squared L2 norm of the weights."""
    vocab, feature_ids = np.unique(features, return_inverse=True)
    tagged_pairs = np.count_nonzero(tags[1:] & tags[:-1] & linked[1:])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = parameters[-2:]
        scores = parameters.take(feature_ids).sum(axis=0) + bias
        marginals, expected_pairs, log_partition = forward_backward(
            scores, coupling, linked
        )
        residuals = marginals - tags
        feature_gradient = sum(
            np.bincount(row, residuals, len(vocab)) for row in feature_ids
        )
        gradient = np.append(
            feature_gradient, [residuals.sum(), expected_pairs - tagged_pairs]
        )
        return log_partition - scores[tags].sum() - coupling * tagged_pairs, gradient

    counts = np.append(
        np.bincount(feature_ids.ravel(), minlength=len(vocab)),
        [len(tags), tagged_pairs],
    )
    solution = minimise(loss, penalty, scales=(1 + counts / 50) ** -0.5)
    return Tagger(vocab, solution[:-2], *solution[-2:])


def forward_backward(
    scores: np.ndarray, coupling: float, linked: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the token marginals, the expected number of adjacent tagged pairs and the log partition function."""
    clipped = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
    odds = np.exp(clipped)
    gain = np.expm1(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE)) * linked
    prev_prob = _forward_filter(odds, gain)
    next_gain = np.roll(gain, -1)
    next_prob = _forward_filter(odds[::-1], next_gain[::-1])[::-1]

    forward_odds = odds * (1 + gain * prev_prob)
    marginals = 1 - 1 / (1 + forward_odds * (1 + next_gain * next_prob))
    pair_marginals = (
        marginals * linked * (1 + gain) * prev_prob / (1 + gain * prev_prob)
    )
    return (
        marginals,
        pair_marginals.sum(),
        np.log1p(forward_odds).sum() + np.maximum(scores - clipped, 0).sum(),
    )


def _forward_filter(odds: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Return, for each token, the probability that the previous token is tagged given only the preceding tokens.

    ``gain`` is the relative change in a token's odds when the previous token is tagged. This is a blocked scan,
    vectorised across blocks. The first pass computes each block's transfer matrix, the incoming states are then
    propagated from block to block, and the second pass runs each block from its incoming state.
    """
    size = len(odds)
    padding = (0, -len(odds) % _SCAN_STEPS)
    odds, gain = (
        np.pad(values, padding).reshape(-1, _SCAN_STEPS).T.copy()
        for values in (odds, gain)
    )
    untagged, tagged = np.eye(2)[:, :, None].repeat(odds.shape[1], axis=2)
    for step_odds, step_gain in zip(odds, gain):
        untagged = untagged + tagged
        scale = 1 / (untagged[0] + untagged[1])
        untagged, tagged = untagged * scale, (untagged + step_gain * tagged) * (
            step_odds * scale
        )

    initial_states = [0.0]
    for tagged_0, tagged_1, total_0, total_1 in np.vstack(
        [tagged, untagged + tagged]
    ).T.tolist():
        prob = initial_states[-1]
        initial_states.append(
            (tagged_0 * (1 - prob) + tagged_1 * prob)
            / (total_0 * (1 - prob) + total_1 * prob)
        )

    result = np.empty_like(odds)
    state = np.array(initial_states[:-1])
    for step in range(_SCAN_STEPS):
        result[step] = state
        state = 1 - 1 / (1 + odds[step] * (1 + gain[step] * state))
    return result.T.ravel()[:size]


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalty: float,
    scales: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a convex loss plus an L2 penalty with L-BFGS, starting from zero.

    ``loss`` returns its value and gradient. ``scales`` holds the typical step size of each parameter.
    """

    def objective(scaled: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(parameters := scaled * scales)
        return (
            value + penalty * dot(parameters, parameters) / 2,
            (gradient + penalty * parameters) * scales,
        )

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return np.einsum("i,i", a, b)

    point = np.zeros(len(scales))
    history = deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction /= (
            dot(history[-1][1], history[-1][1]) / history[-1][2]
            if history
            else 1 + np.abs(gradient).max()
        )
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - dot(grad_diff, direction) / curvature) * step

        while (trial := objective(point + direction))[0] > value + 1e-4 * dot(
            gradient, direction
        ) + 1e-9:
            direction /= 2
        if value - trial[0] <= 1e-4 * value + 1e-9:
            return (point + direction) * scales
        history.append(
            (direction, grad_diff := trial[1] - gradient, dot(direction, grad_diff))
        )
        point, (value, gradient) = point + direction, trial
    return point * scales
