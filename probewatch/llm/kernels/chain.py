"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from probewatch.llm.kernels.fitting import minimise

# Prior log-odds of tag 1, low enough that an untrained model tags nothing.
_PRIOR = -6.0
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LinearChainCrf:
    """``weights`` score tag 1 by feature; ``transitions[i, j]`` scores tag j after tag i.

    Methods take the concatenated tokens of many sequences: ``features`` has one row of feature
    indices per template, and ``is_start`` marks the first token of each sequence. Start tokens are
    scored as if preceded by tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for tag 1. The score for tag 0 is zero."""
        return np.clip(
            _PRIOR + self.weights[features].sum(0), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the probability of tag 1 at each token, given its whole sequence."""
        pair_marginals, _ = forward_backward(
            self.emissions(features), self.transitions, is_start
        )
        return np.minimum(pair_marginals[:, 1].sum(0), 1.0)


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    penalty: float,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the boolean tags."""
    active_features, compact_features = np.unique(features, return_inverse=True)
    prev_tags = np.roll(tags, 1) & ~is_start
    transition_counts = np.bincount(2 * prev_tags + tags, minlength=4)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCrf(params[4:], params[:4].reshape(2, 2))
        emissions = model.emissions(compact_features)
        pair_marginals, log_partition = forward_backward(
            emissions, model.transitions, is_start
        )
        errors = pair_marginals[:, 1].sum(0) - tags
        weight_grad = sum(
            np.bincount(row, errors, len(active_features)) for row in compact_features
        )
        gradient = np.concatenate(
            [pair_marginals.sum(2).ravel() - transition_counts, weight_grad]
        )
        loss = log_partition - emissions[tags].sum() - params[:4] @ transition_counts
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    best_params = minimise(objective, 4 + len(active_features))
    weights = np.zeros(n_features, np.float32)
    weights[active_features] = best_params[4:]
    return LinearChainCrf(weights, best_params[:4].reshape(2, 2))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return marginals of tags i, j at tokens t - 1, t, and the sum of log partition functions."""
    potentials = np.where(
        is_start, np.exp(transitions[:1, :, None]), np.exp(transitions[:, :, None])
    )
    potentials[:, 1] *= np.exp(emissions, dtype=np.float64)
    start = np.array([[1.0], [0.0]])
    end = np.ones((2, 1))
    forward = np.where(is_start, start, _running_products(start, potentials))
    backward = _running_products(end, potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    potentials *= forward[:, None]
    log_partition = np.log(potentials.sum((0, 1))).sum()
    potentials *= backward
    return potentials / potentials.sum((0, 1)), log_partition


def _running_products(start: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """For each t, multiply ``start`` by all 2 x 2 matrices before t and normalise to sum to one.

    This is a prefix scan: multiplying adjacent matrices halves the problem, so the work is linear
    and there is no loop over tokens.
    """
    n = matrices.shape[2]
    if n <= 1:
        return start[:, :n] / start.sum()
    even = matrices[..., 0 : n - 1 : 2]
    odd = matrices[..., 1::2]
    merged = matrices[..., ::2].copy()
    merged[..., : n // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
    vectors = np.empty((2, n))
    vectors[:, ::2] = even_vectors = _running_products(
        start, merged / merged.sum((0, 1))
    )
    odd_vectors = (
        even_vectors[0, : n // 2] * even[0] + even_vectors[1, : n // 2] * even[1]
    )
    vectors[:, 1::2] = odd_vectors / odd_vectors.sum(0)
    return vectors
