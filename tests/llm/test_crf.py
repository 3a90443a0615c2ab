"""Tests for the linear-chain CRF against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from tableprep.llm.batches import lengths_to_offsets
from tableprep.llm.crf import OUTSIDE_TAG, LinearChain

N_TAGS = 3


def random_chain(rng):
    return LinearChain(
        rng.normal(size=(5, N_TAGS)), 2 * rng.normal(size=(N_TAGS, N_TAGS))
    )


def path_scores(chain, emissions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(
            chain.transitions[tag_pair]
            for tag_pair in pairwise([OUTSIDE_TAG, *path, OUTSIDE_TAG])
        )
        for path in product(range(N_TAGS), repeat=len(emissions))
    }


@pytest.mark.parametrize("lead_of_outside", [0, 3, 8])
def test_viterbi_finds_best_path_regardless_of_pruning(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    for _ in range(20):
        chain = random_chain(rng)
        offsets = lengths_to_offsets(rng.integers(0, 6, 12))
        emissions = 3 * rng.normal(size=(offsets[-1], N_TAGS))
        emissions[:, OUTSIDE_TAG] += lead_of_outside
        tags = chain.best_tags(emissions, offsets)
        for start, end in pairwise(np.unique(offsets)):
            scores = path_scores(chain, emissions[start:end])
            assert tuple(tags[start:end]) == max(scores, key=scores.get)


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    chain = random_chain(rng)
    offsets = lengths_to_offsets([3, 1, 4])
    features = rng.integers(0, 5, (2, 8))
    tags = rng.integers(0, N_TAGS, 8)

    def log_likelihood():
        total = 0
        for start, end in pairwise(offsets):
            scores = path_scores(chain, chain.emissions(features[:, start:end]))
            total += scores[tuple(tags[start:end])] - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    baseline = log_likelihood()
    gradients = chain.gradients(features, tags, offsets)
    for params, gradient in zip(
        (chain.weights, chain.transitions), gradients, strict=True
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6
