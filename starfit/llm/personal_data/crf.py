"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over a batch of texts.

Arrays have one row per label and one column per token. Label 0 is the background (non-PII) label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_PASSES = 6

# Training samples contain few repeated mentions, so the prior log-odds that two share a label are set high
# enough to outweigh a typical local context.
_PRIOR_AGREEMENT = 14.0
_PRIOR_PRECISION = 0.1
_LEARNING_RATE = 0.7
_N_STEPS = 50

# Clip belief factors at e^-20 so that their products do not underflow in float32.
_LOG_FLOOR = -20


@dataclass
class TokenGraph:
    """CRF graph over tokens. `features` has one row per feature template.

    A chain edge links each token to the previous one, except at the indices in `breaks`. Each column
    of `skips` is a skip edge between two distant tokens.
    """

    features: np.ndarray
    breaks: np.ndarray
    skips: np.ndarray


@dataclass
class Beliefs:
    """Per-token label marginals, with the incoming messages from the left, the right and skip edges."""

    marginals: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    from_partner: np.ndarray


@dataclass
class Weights:
    """CRF log-potentials for label-feature pairs, chain transitions and skip edges."""

    feature: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def alone(self, features: np.ndarray) -> np.ndarray:
        """Return each token's label probabilities, assuming non-PII neighbours and no skip edges."""
        transition_scores = self.chain[0] + self.chain[:, 0]
        return _normalise(
            _stable_exp(
                sum(self.feature.take(row, axis=1) for row in features)
                + transition_scores[:, None]
            )
        )

    def infer(self, graph: TokenGraph, allowed: np.ndarray | bool = True) -> Beliefs:
        """Run loopy belief propagation. Labels that are not `allowed` for a token get probability 0."""
        unary = (
            _stable_exp(sum(self.feature.take(row, axis=1) for row in graph.features))
            * allowed
        )
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        mentions, receivers = np.unique(graph.skips.ravel(), return_inverse=True)
        from_left = np.ones_like(unary)
        from_right = np.ones_like(unary)
        local = unary.copy()
        from_partner = np.ones((len(unary), len(receivers)), unary.dtype)

        for _ in range(N_PASSES):
            from_left[:, 1:] = _normalise(chain.T @ (local * from_left))[:, :-1]
            from_right[:, :-1] = _normalise(chain @ (local * from_right))[:, 1:]
            from_left[:, graph.breaks] = from_right[:, graph.breaks - 1] = 1

            beliefs = (
                local[:, mentions] * from_left[:, mentions] * from_right[:, mentions]
            )
            outgoing = _normalise(skip @ (beliefs[:, receivers] / from_partner))
            from_partner = np.roll(outgoing, graph.skips.shape[1], axis=1)
            local[:, mentions] = unary[:, mentions] * _stable_exp(
                _sum_by_key(receivers, np.log(from_partner), len(mentions))
            )
        return Beliefs(
            _normalise(local * from_left * from_right),
            from_left,
            from_right,
            from_partner,
        )


def fit_crf(
    graph: TokenGraph, labels: np.ndarray, n_labels: int, n_features: int
) -> Weights:
    """Maximise the likelihood of `labels` under a Gaussian prior, using AdaGrad with expectations from belief propagation."""
    skip_prior = _PRIOR_AGREEMENT * np.eye(n_labels, dtype=np.float32)
    priors = [
        np.zeros((n_labels, n_features), np.float32),
        np.zeros_like(skip_prior),
        skip_prior,
    ]
    params = [prior.copy() for prior in priors]
    accumulators = [np.ones_like(prior) for prior in priors]
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    # Initialise from the label frequencies, or large early gradients would shrink all later AdaGrad steps.
    frequencies = (one_hot.sum(axis=1) + 0.1) / (len(labels) + 0.1 * n_labels)
    params[0] += np.log(frequencies)[:, None] / len(graph.features)
    priors[0] += params[0]

    for _ in range(_N_STEPS):
        for param, prior, accumulator, gradient in zip(
            params,
            priors,
            accumulators,
            _compute_gradients(Weights(*params), graph, one_hot),
        ):
            gradient -= _PRIOR_PRECISION * (param - prior)
            accumulator += np.square(gradient)
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return Weights(*params)


def _compute_gradients(
    weights: Weights, graph: TokenGraph, one_hot: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood gradient of each weight: its observed count minus its expected count."""
    beliefs = weights.infer(graph)
    feature_grad = sum(
        _sum_by_key(row, one_hot - beliefs.marginals, weights.feature.shape[1])
        for row in graph.features
    )

    edge_ends = np.delete(np.arange(one_hot.shape[1]), graph.breaks)
    cavity_beliefs = (beliefs.marginals / beliefs.from_right)[:, edge_ends - 1], (
        beliefs.marginals / beliefs.from_left
    )[:, edge_ends]
    chain_grad = one_hot[:, edge_ends - 1] @ one_hot[
        :, edge_ends
    ].T - _expected_pair_counts(*cavity_beliefs, weights.chain)

    cavity_beliefs = np.hsplit(
        beliefs.marginals[:, graph.skips.ravel()] / beliefs.from_partner, 2
    )
    skip_grad = one_hot[:, graph.skips[0]] @ one_hot[
        :, graph.skips[1]
    ].T - _expected_pair_counts(*cavity_beliefs, weights.skip)
    return [feature_grad, chain_grad, (skip_grad + skip_grad.T) / 2]


def _expected_pair_counts(
    first: np.ndarray, second: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return expected label pair counts over edges, given each endpoint's belief excluding that edge's message."""
    potentials = np.exp(weights)
    return potentials * (first / (first * (potentials @ second)).sum(axis=0) @ second.T)


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    return np.array([np.bincount(keys, row, n_keys) for row in values], np.float32)


def _stable_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_values - log_values.max(axis=0), _LOG_FLOOR))


def _normalise(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    return values
