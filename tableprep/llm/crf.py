"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated into flat arrays, delimited by ``offsets``, and processed together one
position at a time, so no padding is needed. Tag 0 means outside any span and is the implicit start
and end state of every sequence. Each token has one feature per template, a row of ``weights``.
"""

from dataclasses import dataclass

import numpy as np

from tableprep.llm.batches import lengths_to_offsets, concat_ranges

OUTSIDE_TAG = 0

_BATCH_SIZE = 64
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.6
_WEIGHT_DECAY = 2e-3


@dataclass(frozen=True)
class LinearChain:
    """A CRF with an emission weight per feature and tag, and a transition score per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
    ) -> "LinearChain":
        """Fit by maximum likelihood using AdaGrad. ``shape`` is ``(n_features, n_tags)``."""
        model = cls(
            np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 0.1) for param in parameters]
        rng = np.random.default_rng(0)
        non_empty = np.flatnonzero(np.diff(offsets))
        for _ in range(_TRAINING_STEPS if len(non_empty) else 0):
            batch_indices = rng.choice(non_empty, _BATCH_SIZE)
            lengths = np.diff(offsets)[batch_indices]
            tokens = concat_ranges(offsets[batch_indices], lengths)
            gradients = model.gradients(
                features[:, tokens], tags[tokens], lengths_to_offsets(lengths)
            )
            for param, accumulator, gradient in zip(
                parameters, accumulators, gradients, strict=True
            ):
                gradient -= _WEIGHT_DECAY * param
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag for each token."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients (observed minus expected counts) by forward-backward.

        All sequences must be non-empty.
        """
        emissions = self.emissions(features).astype(float)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        observed = np.eye(len(exp_transitions))[tags]
        first_tokens = offsets[:-1]
        last_tokens = offsets[1:] - 1
        start_state = np.eye(len(exp_transitions))[OUTSIDE_TAG]

        steps = _token_indices_by_position(first_tokens, np.diff(offsets))
        prev_alpha, alpha, beta = (np.empty_like(exp_emissions) for _ in range(3))
        for position, tokens in enumerate(steps):
            prev_alpha[tokens] = alpha[tokens - 1] if position else start_state
            alpha[tokens] = _normalise_rows(
                prev_alpha[tokens] @ exp_transitions * exp_emissions[tokens]
            )
        beta[last_tokens] = exp_transitions[:, OUTSIDE_TAG]
        for tokens in reversed(steps[1:]):
            beta[tokens - 1] = _normalise_rows(
                (exp_emissions[tokens] * beta[tokens]) @ exp_transitions.T
            )

        weighted_beta = exp_emissions * beta
        weighted_beta /= (prev_alpha @ exp_transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        residuals = observed - prev_alpha @ exp_transitions * weighted_beta
        prev_observed = np.roll(observed, 1, axis=0)
        prev_observed[first_tokens] = start_state
        transition_grads = (
            prev_observed.T @ observed - prev_alpha.T @ weighted_beta * exp_transitions
        )
        transition_grads[:, OUTSIDE_TAG] += residuals[last_tokens].sum(axis=0)
        weight_grads = [
            np.bincount(
                features.ravel(),
                np.tile(tag_residuals, len(features)),
                len(self.weights),
            )
            for tag_residuals in residuals.T
        ]
        return np.column_stack(weight_grads), transition_grads

    def best_tags(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the exact Viterbi path of each sequence, breaking ties by lowest tag."""
        tags = np.full(len(emissions), OUTSIDE_TAG)
        candidates = self._possibly_in_span(emissions)
        if len(candidates):
            is_run_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
                candidates, offsets
            )
            run_offsets = np.append(np.flatnonzero(is_run_start), len(candidates))
            tags[candidates] = self._viterbi(emissions[candidates], run_offsets)
        return tags

    def _possibly_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that may be in a span. Typical text has few of these.

        The best path includes a span only if it scores higher than tagging its tokens as outside.
        A token is therefore pruned if no span containing it can improve the score, even assuming
        the best tag and transition at every position.
        """
        transitions = self.transitions
        gains = np.full(len(emissions), -1e6, emissions.dtype)
        for tag in range(1, len(transitions)):
            np.maximum(gains, emissions[:, tag] + transitions[:, tag].max(), out=gains)
        gains -= emissions[:, OUTSIDE_TAG] + transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
        max_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(
            max_gains
            + transitions[:, OUTSIDE_TAG].max()
            - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
            > -0.01
        )

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps = _token_indices_by_position(offsets[:-1], np.diff(offsets))
        last_tokens = offsets[1:] - 1
        scores = emissions.astype(float)
        backpointers = np.zeros(emissions.shape, np.uint16)
        scores[steps[0]] += self.transitions[OUTSIDE_TAG]
        for tokens in steps[1:]:
            path_scores = scores[tokens - 1, None, :] + self.transitions.T
            backpointers[tokens] = path_scores.argmax(axis=2)
            scores[tokens] += path_scores.max(axis=2)
        tags = np.empty(len(emissions), np.int64)
        tags[last_tokens] = (
            scores[last_tokens] + self.transitions[:, OUTSIDE_TAG]
        ).argmax(axis=1)
        for tokens in reversed(steps[1:]):
            tags[tokens - 1] = backpointers[tokens, tags[tokens]]
        return tags


def _token_indices_by_position(
    starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the token indices at each position, across all sequences that are long enough."""
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
    return [sorted_starts[:n] + position for position, n in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
