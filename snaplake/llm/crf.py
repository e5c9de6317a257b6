"""A binary linear-chain conditional random field with Viterbi decoding and forward-backward training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a sequence as ``features @ emission`` per item labeled 1, plus ``transition[a, b]`` per transition."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence. Ties resolve to label 1."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transition.tolist()
        first_score, *remaining_scores = (features @ self.emission).tolist()
        best_0 = 0.0
        best_1 = first_score
        backpointers = []
        for score in remaining_scores:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def marginals(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's probability of label 1 and the expected transition counts for a padded batch."""
        scores = np.stack([np.zeros(mask.shape), features @ self.emission], axis=-1)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for t in range(1, mask.shape[1]):
            log_alpha = (
                np.logaddexp.reduce(
                    forward[:, t - 1, :, None] + self.transition, axis=1
                )
                + scores[:, t]
            )
            forward[:, t] = np.where(mask[:, t, None], log_alpha, forward[:, t - 1])
        for t in range(mask.shape[1] - 1, 0, -1):
            log_beta = np.logaddexp.reduce(
                self.transition + (scores[:, t] + backward[:, t])[:, None, :], axis=2
            )
            backward[:, t - 1] = np.where(mask[:, t, None], log_beta, 0.0)
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        edge_mask = mask[:, 1:]
        edge_log_probs = (
            forward[:, :-1][edge_mask][:, :, None]
            + self.transition
            + (scores + backward)[:, 1:][edge_mask][:, None, :]
        )
        return np.exp(forward[..., 1] + backward[..., 1]) * mask, np.exp(
            edge_log_probs
        ).sum(axis=0)


def fit_crf(
    sequences: Sequence[np.ndarray],
    labels: Sequence[Sequence[int]],
    prior: LinearChainCRF,
    prior_strength: float = 1.0,
    iterations: int = 80,
    step_size: float = 0.3,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of the labels with AdaGrad, under a Gaussian prior centered on ``prior``."""
    if not sequences:
        return prior
    mask = (
        np.arange(max(map(len, sequences)))
        < np.array([len(sequence) for sequence in sequences])[:, None]
    )
    features = np.zeros((*mask.shape, len(prior.emission)))
    targets = np.zeros(mask.shape, dtype=int)
    features[mask], targets[mask] = np.concatenate(sequences), np.concatenate(labels)
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    prior_mean = np.concatenate([prior.emission, prior.transition.ravel()])
    weights = prior_mean
    squared_grad_sum = np.full(len(prior_mean), 1e-9)
    model = prior
    for _ in range(iterations):
        probs, expected_transitions = model.marginals(features, mask)
        likelihood_grad = np.concatenate(
            [
                np.tensordot(targets - probs, features, 2),
                observed_transitions - expected_transitions.ravel(),
            ]
        )
        gradient = likelihood_grad - prior_strength * (weights - prior_mean)
        squared_grad_sum += gradient**2
        weights = weights + step_size * gradient / np.sqrt(squared_grad_sum)
        model = LinearChainCRF(weights[:-4], weights[-4:].reshape(2, 2))
    return model
