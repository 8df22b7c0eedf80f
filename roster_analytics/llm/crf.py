"""Vectorized linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each row is a token, and `lengths` splits the rows into consecutive sequences. All sequences are
processed as a batch, one position per step, so the step count equals the maximum sequence length.
"""

from collections.abc import Callable

import numpy as np

from roster_analytics.llm.batches import lengths_to_offsets

_INITIAL_STEP_SIZE = 0.15
_MOMENTUM, _VARIANCE_DECAY = 0.7, 0.7


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence.

    A path's score is the sum of its `emissions[token, label]` and `transitions[label, next_label]`.
    Ties resolve to the lowest label index while backtracking from the end of the sequence.
    """
    steps = _token_indices_by_position(lengths)
    trellis = []
    for tokens in steps:
        # Use a (label, sequence) layout so the max reduction operates on long, contiguous rows.
        scores = np.ascontiguousarray(emissions.take(tokens, axis=0).T)
        if trellis:
            scores += (
                trellis[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0)
        trellis.append(scores)

    labels = np.zeros(len(emissions), np.int64)
    next_labels = np.empty(0, np.int64)
    for tokens, scores in zip(reversed(steps), reversed(trellis)):
        scores[:, : len(next_labels)] += transitions.take(next_labels, axis=1)
        labels[tokens] = next_labels = scores.argmax(axis=0)
    return labels


def expected_counts(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts using forward-backward."""
    steps = _token_indices_by_position(lengths)
    edge_potentials = np.exp(transitions)
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    alpha = _normalize_rows(potentials)
    beta = np.ones_like(potentials)
    for tokens in steps[1:]:
        alpha[tokens] = _normalize_rows(
            alpha[tokens - 1] @ edge_potentials * potentials[tokens]
        )
    pair_sums = np.zeros_like(edge_potentials)
    for tokens in reversed(steps[1:]):
        weighted_beta = potentials[tokens] * beta[tokens]
        prev_beta = weighted_beta @ edge_potentials.T
        normalizers = (alpha[tokens - 1] * prev_beta).sum(axis=1, keepdims=True)
        pair_sums += alpha[tokens - 1].T @ (weighted_beta / normalizers)
        beta[tokens - 1] = prev_beta / normalizers
    return alpha * beta, pair_sums * edge_potentials


def fit(
    emission_fn: Callable[[np.ndarray], np.ndarray],
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    labels: np.ndarray,
    lengths: np.ndarray,
    *,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions with Adam, maximizing the L2-regularized log-likelihood.

    The weights have the given `shape`, with labels on the last axis. `emission_fn` is the linear
    map from weights to emissions. `gradient_fn` is its transpose, which accumulates per-token,
    per-label gradients into weight gradients.
    """
    one_hot = np.eye(shape[-1])[labels]
    non_start_indices = np.setdiff1d(
        np.arange(len(labels)), lengths_to_offsets(lengths)
    )
    observed_pairs = one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]
    params = weights, transitions = np.zeros(shape), np.zeros_like(observed_pairs)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, iterations + 1):
        marginals, expected_pairs = expected_counts(
            emission_fn(weights), transitions, lengths
        )
        step_size = _INITIAL_STEP_SIZE * (1 - (step - 1) / iterations)
        gradients = gradient_fn(one_hot - marginals), observed_pairs - expected_pairs
        for param, gradient, exp_avg, exp_avg_sq in zip(
            params, gradients, exp_avgs, exp_avg_sqs
        ):
            gradient -= penalty * param
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _VARIANCE_DECAY) * (gradient**2 - exp_avg_sq)
            gradient_rms = np.sqrt(exp_avg_sq / (1 - _VARIANCE_DECAY**step)) + 1e-8
            param += step_size * exp_avg / (1 - _MOMENTUM**step) / gradient_rms
    return weights, transitions


def _token_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each position, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + position
        for position, batch_size in enumerate(batch_sizes)
    ]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
