"""A linear-chain conditional random field (CRF). Each timestep is vectorised across a batch of sequences."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rentloom.llm.arrays import lengths_to_offsets, concat_ranges

SEQUENCES_PER_BATCH = 2048


class TokenSequences(NamedTuple):
    """Concatenated token sequences. Tokens with identical features share a token type.

    ``neighbours[k]`` holds, for each token, the type of the k-th token in its context window. ``bounds`` holds the
    sequence start offsets, followed by the token count. Every type must have at least one feature known to the model.
    """

    type_features: Sequence[Sequence[str]]
    neighbours: np.ndarray
    bounds: np.ndarray


def _iter_timestep_batches(offsets: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Batch sequences by descending length and yield each batch's token indices, one array per timestep."""
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), SEQUENCES_PER_BATCH):
        batch = by_length[batch_start : batch_start + SEQUENCES_PER_BATCH]
        starts, n_active = offsets[batch], np.searchsorted(
            -lengths[batch], -np.arange(lengths[batch[0]])
        )
        yield [starts[:n] + position for position, n in enumerate(n_active.tolist())]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's best label path, given (token, label) emission and (label, next) transition scores."""
    labels = np.zeros(len(emissions), np.int64)
    transition_scores = transitions[:, :, None]
    for timesteps in _iter_timestep_batches(offsets):
        best_scores = [np.ascontiguousarray(emissions[timesteps[0]].T)]
        for tokens in timesteps[1:]:
            best_scores.append(
                (best_scores[-1][:, None, : len(tokens)] + transition_scores).max(
                    axis=0
                )
            )
            best_scores[-1] += emissions[tokens].T
        next_labels = labels[:0]
        for tokens, scores in zip(reversed(timesteps), reversed(best_scores)):
            scores[:, : len(next_labels)] += transitions[:, next_labels]
            labels[tokens] = next_labels = scores.argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts, using the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    pair_sums = np.zeros_like(exp_transitions)
    for timesteps in _iter_timestep_batches(offsets):
        for position, tokens in enumerate(timesteps):
            alpha = potentials[tokens] * (
                forward[tokens - 1] @ exp_transitions if position else 1
            )
            forward[tokens] = alpha / alpha.sum(axis=1, keepdims=True)
        for tokens in reversed(timesteps[1:]):
            prev_alpha = forward[tokens - 1]
            weighted_beta = potentials[tokens] * backward[tokens]
            prev_beta = weighted_beta @ exp_transitions.T
            norm = (prev_alpha * prev_beta).sum(axis=1, keepdims=True)
            pair_sums += (prev_alpha / norm).T @ weighted_beta
            backward[tokens - 1] = prev_beta / norm
    return forward * backward, pair_sums * exp_transitions


def _compute_emissions(type_scores: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    return sum(
        type_scores[:, position].take(types, axis=0)
        for position, types in enumerate(neighbours)
    )


def _select_features(sequences: TokenSequences) -> list[str]:
    """Return the features seen on more than one token or shared by all types. The rest would only overfit."""
    counts: Counter[str] = Counter()
    for names, type_count in zip(
        sequences.type_features, np.bincount(sequences.neighbours.ravel()).tolist()
    ):
        counts.update(dict.fromkeys(names, type_count))
    shared_features = set.intersection(*map(set, sequences.type_features))
    return sorted(
        shared_features.union(
            name for name in counts if counts[name] > len(sequences.neighbours)
        )
    )


@dataclass(frozen=True)
class Crf:
    """A CRF with weights indexed by (feature, window position, label) and transitions by (label, next label)."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        labels: np.ndarray,
        n_labels: int,
        l2_penalty: float = 0.1,
        n_epochs: int = 60,
    ) -> "Crf":
        """Train with AdaGrad, maximising the L2-regularised conditional log-likelihood of the labels."""
        features = {name: i for i, name in enumerate(_select_features(sequences))}
        design_matrix = np.zeros(
            (len(sequences.type_features), len(features)), np.float32
        )
        for row, names in zip(design_matrix, sequences.type_features):
            row[[features[name] for name in names if name in features]] = 1
        non_initial_tokens = np.setdiff1d(np.arange(len(labels)), sequences.bounds)
        observed_counts = np.zeros((n_labels, n_labels))
        np.add.at(
            observed_counts,
            (labels[non_initial_tokens - 1], labels[non_initial_tokens]),
            1,
        )
        flat_indices = [
            (types[:, None] * n_labels + np.arange(n_labels)).ravel()
            for types in sequences.neighbours
        ]

        weights = np.zeros((len(features), len(flat_indices), n_labels), np.float32)
        transitions = np.zeros_like(observed_counts)
        squared_grad_sums = np.ones_like(weights), np.ones_like(transitions)
        for _ in range(n_epochs):
            emissions = _compute_emissions(
                np.tensordot(design_matrix, weights, 1), sequences.neighbours
            )
            errors, expected_counts = forward_backward(
                emissions.astype(np.float64), transitions, sequences.bounds
            )
            errors[np.arange(len(labels)), labels] -= 1
            type_errors = [
                np.bincount(idx, errors.ravel(), len(design_matrix) * n_labels).reshape(
                    -1, n_labels
                )
                for idx in flat_indices
            ]
            grads = (
                np.tensordot(
                    design_matrix.T, np.stack(type_errors, axis=1, dtype=np.float32), 1
                ),
                expected_counts - observed_counts,
            )
            for params, grad, squared_grad_sum in zip(
                (weights, transitions), grads, squared_grad_sums
            ):
                grad += l2_penalty * params
                squared_grad_sum += grad**2
                params -= grad / np.sqrt(squared_grad_sum)
        return cls(features, weights, transitions.astype(np.float32))

    def decode(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the Viterbi labels and each token's marginal probability of a non-zero label.

        Probabilities are computed only for sequences whose best path has a non-zero label, and are 0 elsewhere.
        Features not seen in training are ignored.
        """
        feature_ids = [
            [self.features[name] for name in names if name in self.features]
            for names in sequences.type_features
        ]
        type_scores = np.add.reduceat(
            self.weights[np.concatenate(feature_ids)],
            lengths_to_offsets(list(map(len, feature_ids)))[:-1],
        )
        emissions = _compute_emissions(type_scores, sequences.neighbours)
        offsets = sequences.bounds
        labels = viterbi(emissions, self.transitions, offsets)
        confidence = np.zeros(len(emissions))
        tagged_sequences = np.unique(
            np.searchsorted(offsets, np.flatnonzero(labels), "right") - 1
        )
        lengths = np.diff(offsets)[tagged_sequences]
        tokens = concat_ranges(offsets[tagged_sequences], lengths)
        marginals, _ = forward_backward(
            emissions[tokens].astype(np.float64),
            self.transitions,
            lengths_to_offsets(lengths),
        )
        confidence[tokens] = 1 - marginals[:, 0]
        return labels, confidence
