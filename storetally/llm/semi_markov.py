"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), batched over many short sequences.

A labelling splits a sequence into segments of bounded width. Label 0 is "outside" and covers single tokens; other
labels can only be assigned to candidate segments, which are scored with segment-level features. Dynamic programming
selects boundaries and labels jointly. It iterates over token positions and is vectorised across sequences.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

NUM_HASHED_FEATURES = 1 << 18
_LOG_ZERO = -1e9


class Lattice(NamedTuple):
    """Concatenated sequences and their candidate segments, which never include a sequence's first or last token.

    Each candidate ends at token ``last``, spans ``width`` tokens and has one row of feature indices in ``features``.
    """

    lengths: np.ndarray
    last: np.ndarray
    width: np.ndarray
    features: np.ndarray


@dataclass(frozen=True, eq=False)
class SemiMarkovField:
    """CRF parameters: ``weights`` by feature index and non-zero label, and ``transitions`` by previous and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        num_labels: int,
        epochs: int = 8,
        learning_rate: float = 0.3,
    ) -> "SemiMarkovField":
        """Maximise the conditional likelihood with AdaGrad. Each batch is a lattice and its candidates' true labels."""
        weights = np.zeros((NUM_HASHED_FEATURES, num_labels), np.float32)
        transitions = np.zeros((num_labels + 1, num_labels + 1))
        weight_grad_sq_sum = np.ones_like(weights)
        transition_grad_sq_sum = np.ones_like(transitions)
        for active_features, lattice, true_labels in [
            (*_reindex_features(lattice), true_labels)
            for lattice, true_labels in batches
        ] * epochs:
            weight_grad, transition_grad = cls(
                weights[active_features], transitions
            ).slopes(lattice, true_labels)
            weight_grad_sq_sum[active_features] += weight_grad**2
            weights[active_features] += (
                learning_rate
                * weight_grad
                / np.sqrt(weight_grad_sq_sum[active_features])
            )
            transition_grad_sq_sum += transition_grad**2
            transitions += (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
        return cls(weights, transitions)

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each segment's emission score for each non-zero label, given one array of indices per feature."""
        return reduce(
            np.add, (self.weights.take(indices, axis=0) for indices in features)
        )

    def may_win(self, scores: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the segments of a given width that could be part of the best labelling.

        A segment qualifies if, for some label and neighbouring labels, it outscores labelling its tokens as outside.
        Any other segment can be removed from a labelling without lowering its score, so it can be pruned before decoding.
        """
        max_entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions[1:] - self.transitions[0]).max(axis=1)
        is_viable = np.zeros(len(scores), bool)
        for label_scores, threshold in zip(
            scores.T,
            (width - 1) * self.transitions[0, 0] - max_entry_gain - max_exit_gain,
        ):
            is_viable |= label_scores > threshold
        return is_viable

    def best_labels(self, lattice: Lattice) -> np.ndarray:
        """Run Viterbi decoding and return each candidate's label, or 0 if it is not on the best path."""
        lattice = _drop_uncovered_tokens(lattice)
        scores = _segment_scores_by_token(
            lattice, lattice.last, self.scores(lattice.features.T)
        )
        alpha_start, alpha_end = _forward_pass(
            scores, lattice.lengths, self.transitions, np.max
        )
        decoded_labels = np.zeros(scores.shape[:2], np.int64)
        pos = np.cumsum(lattice.lengths) - 1
        seq_starts, label, offsets = (
            pos + 1 - lattice.lengths,
            np.zeros_like(pos),
            np.arange(scores.shape[1]),
        )
        while len(pos):
            best_offset = np.argmax(
                alpha_start[pos[:, None] - offsets, label[:, None]]
                + scores[pos, :, label],
                axis=1,
            )
            decoded_labels[pos, best_offset] = label
            pos = pos - best_offset - 1
            pos, seq_starts, label = (
                values[pos >= seq_starts] for values in (pos, seq_starts, label)
            )
            label = np.argmax(alpha_end[pos] + self.transitions.T[label], axis=1)
        return decoded_labels[lattice.last, lattice.width - 1]

    def slopes(
        self, lattice: Lattice, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        emissions = self.scores(lattice.features.T)
        num_tokens = lattice.lengths.sum()
        segment_starts = lattice.last - lattice.width + 1
        alpha_start, alpha_end = _forward_pass(
            _segment_scores_by_token(lattice, lattice.last, emissions),
            lattice.lengths,
            self.transitions,
            _logsumexp,
        )
        reversed_scores = _segment_scores_by_token(
            lattice, num_tokens - 1 - segment_starts, emissions
        )
        beta_end, beta_start = (
            a[::-1]
            for a in _forward_pass(
                reversed_scores, lattice.lengths[::-1], self.transitions.T, _logsumexp
            )
        )
        seq_ends = np.cumsum(lattice.lengths) - 1
        log_partition = np.repeat(alpha_end[seq_ends, 0], lattice.lengths)

        emission_grad = np.eye(len(self.transitions))[true_labels, 1:]
        emission_grad -= np.exp(
            alpha_start[segment_starts, 1:]
            + emissions
            + beta_end[lattice.last, 1:]
            - log_partition[segment_starts, None]
        )
        feature_indices = lattice.features.ravel()
        features_per_segment = lattice.features.shape[1]
        weight_grad = [
            np.bincount(
                feature_indices,
                np.repeat(column, features_per_segment),
                len(self.weights),
            )
            for column in emission_grad.T
        ]

        transition_pos = np.setdiff1d(np.arange(num_tokens), seq_ends)
        pairwise_scores = (
            alpha_end[transition_pos, :, None]
            + self.transitions
            + beta_start[transition_pos + 1, None, :]
        )
        transition_grad = -np.exp(
            pairwise_scores - log_partition[transition_pos, None, None]
        ).sum(axis=0)
        token_labels = np.zeros(num_tokens, np.int64)
        segment_continues = np.zeros(num_tokens, bool)
        for segment in np.flatnonzero(true_labels):
            token_labels[segment_starts[segment] : lattice.last[segment] + 1] = (
                true_labels[segment]
            )
            segment_continues[segment_starts[segment] : lattice.last[segment]] = True
        transition_pos = transition_pos[~segment_continues[transition_pos]]
        np.add.at(
            transition_grad,
            (token_labels[transition_pos], token_labels[transition_pos + 1]),
            1,
        )
        return np.transpose(weight_grad), transition_grad


def _drop_uncovered_tokens(lattice: Lattice) -> Lattice:
    """Compact the lattice to one sequence per run of tokens covered by candidates. Other tokens always get label 0."""
    num_tokens = lattice.lengths.sum()
    start_counts, end_counts = (
        np.bincount(lattice.last + 1 - offset, minlength=num_tokens)
        for offset in (lattice.width, 0)
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts + 2
    run_index = np.searchsorted(ends, lattice.last, "right")
    return lattice._replace(
        lengths=lengths, last=lattice.last + (np.cumsum(lengths) - 1 - ends)[run_index]
    )


def _reindex_features(lattice: Lattice) -> tuple[np.ndarray, Lattice]:
    """Return the distinct feature indices that a lattice uses, and the lattice reindexed to that subset."""
    active_features, features = np.unique(lattice.features, return_inverse=True)
    return active_features, lattice._replace(
        features=features.reshape(lattice.features.shape).astype(np.int32)
    )


def _segment_scores_by_token(
    lattice: Lattice, segment_ends: np.ndarray, emissions: np.ndarray
) -> np.ndarray:
    """Return a dense array of segment scores indexed by [last token, width - 1, label]."""
    scores = np.full(
        (lattice.lengths.sum(), lattice.width.max(initial=1), emissions.shape[1] + 1),
        _LOG_ZERO,
        np.float32,
    )
    scores[:, 0, 0] = 0
    scores[segment_ends, lattice.width - 1, 1:] = emissions
    return scores


def _forward_pass(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    reduce_fn: Callable[..., np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward scores, by token and label, for starting a segment at that token and for ending one there."""
    alpha_start, alpha_end = np.zeros((2, len(scores), len(transitions)))
    seq_starts = np.cumsum(lengths) - lengths
    offsets = np.arange(scores.shape[1])
    for step in range(lengths.max(initial=0)):
        pos = seq_starts[lengths > step] + step
        if step:
            alpha_start[pos] = reduce_fn(
                alpha_end[pos - 1, :, None] + transitions, axis=1
            )
        alpha_end[pos] = reduce_fn(
            alpha_start[pos[:, None] - offsets[: step + 1]] + scores[pos, : step + 1],
            axis=1,
        )
    return alpha_start, alpha_end


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)
