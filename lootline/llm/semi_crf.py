"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) with hashed segment-level features.

A segmentation splits a sequence into labelled segments of bounded length and tokens outside any segment. Its score
sums the segments' feature weights and a transition weight for each pair of adjacent segments. Outside tokens score 0.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from lootline.llm.adam import Adam
from lootline.llm.arrays import get_parent_indices

NUM_FEATURE_BUCKETS = 1 << 18

_BATCH_SIZE = 64


class Candidates(NamedTuple):
    """Candidate segments, each with a start token index, a length in tokens and a row of feature bucket indices."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A training sequence's candidates and their gold labels, with -1 for candidates that are not segments."""

    candidates: Candidates
    kinds: np.ndarray


class _Path(NamedTuple):
    score: float
    segment: tuple[int, int, int] | None = None
    before: "_Path | None" = None


class SemiCRF:
    """A semi-Markov CRF with feature and transition weights for ``num_labels`` segment labels."""

    def __init__(self, num_labels: int):
        self.weights = np.zeros((NUM_FEATURE_BUCKETS, num_labels), np.float32)
        self.transitions = np.zeros((num_labels, num_labels))

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return each candidate's score for each label."""
        return sum(
            self.weights.take(buckets, axis=0) for buckets in candidates.features.T
        ).astype(np.float64)

    def fit(self, examples: Sequence[Example], epochs: int = 6, seed: int = 1) -> None:
        """Maximise the conditional likelihood of the examples' gold segments."""
        rng = np.random.default_rng(seed)
        examples = [example for example in examples if len(example.kinds)]
        weight_optimiser = Adam(self.weights, 0.1, epsilon=0.1)
        transition_optimiser = Adam(self.transitions, 0.02, epsilon=0.1)
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for batch_start in range(0, len(order), _BATCH_SIZE):
                batch = [
                    examples[index]
                    for index in order[batch_start : batch_start + _BATCH_SIZE]
                ]
                candidates = Candidates(
                    *map(
                        np.concatenate, zip(*(example.candidates for example in batch))
                    )
                )
                sequence_ids = get_parent_indices(
                    np.array([len(example.kinds) for example in batch])
                )
                labels = np.concatenate([example.kinds for example in batch])

                score_grad, transition_grad = self.expectations(
                    sequence_ids, candidates
                )
                gold = np.flatnonzero(labels >= 0)
                score_grad[gold, labels[gold]] -= 1
                ends = candidates.starts[gold] + candidates.lengths[gold]
                is_adjacent = (sequence_ids[gold, None] == sequence_ids[gold]) & (
                    ends[:, None] == candidates.starts[gold]
                )
                np.subtract.at(
                    transition_grad,
                    tuple(labels[gold][indices] for indices in np.nonzero(is_adjacent)),
                    1,
                )

                transition_optimiser.step(transition_grad)
                needs_update = np.abs(score_grad).max(axis=1) > 1e-4
                buckets = candidates.features[needs_update]
                weight_optimiser.step_scattered(
                    np.repeat(score_grad[needs_update], buckets.shape[1], axis=0),
                    buckets.ravel(),
                )

    def expectations(
        self, sequence_ids: np.ndarray, candidates: Candidates
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate label marginals and expected transition counts by forward-backward over short sequences."""
        starts = candidates.starts
        ends = candidates.starts + candidates.lengths
        num_labels = len(self.transitions)
        potentials = np.exp(self.scores(candidates))
        transition_potentials = np.exp(self.transitions)
        shape = (sequence_ids.max() + 1, ends.max() + 2)

        # Forward pass: sum over segmentations before each boundary, by what ends there (no segment, or a given label).
        alpha_outside = np.ones(shape)
        alpha = np.zeros((*shape, num_labels))
        incoming = np.zeros_like(potentials)
        for boundary in range(shape[1] - 1):
            active = np.flatnonzero(starts == boundary)
            incoming[active] = (
                alpha_outside[:, boundary, None]
                + alpha[:, boundary] @ transition_potentials
            )[sequence_ids[active]]
            alpha[sequence_ids[active], ends[active]] += (
                incoming[active] * potentials[active]
            )
            alpha_outside[:, boundary + 1] = alpha_outside[:, boundary] + alpha[
                :, boundary
            ].sum(axis=1)
        normalisers = alpha_outside[:, -1]

        # Backward pass: sum over segmentations after each boundary, by what starts there.
        beta_outside = np.ones(shape)
        beta = np.zeros((*shape, num_labels))
        outgoing = np.zeros_like(potentials)
        for boundary in range(shape[1] - 2, 0, -1):
            active = np.flatnonzero(ends == boundary)
            outgoing[active] = (
                beta_outside[:, boundary, None]
                + beta[:, boundary] @ transition_potentials.T
            )[sequence_ids[active]]
            beta[sequence_ids[active], starts[active]] += (
                potentials[active] * outgoing[active]
            )
            beta_outside[:, boundary - 1] = beta_outside[:, boundary] + beta[
                :, boundary
            ].sum(axis=1)

        marginals = incoming * potentials * outgoing / normalisers[sequence_ids, None]
        return (
            marginals,
            np.einsum("sbj,sbk->jk", alpha / normalisers[:, None, None], beta)
            * transition_potentials,
        )

    def best_segments(
        self, batches: Iterable[Candidates]
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi decoding on one sequence and return the label, start and end of each segment."""
        # Pruning a segment that scores below this never lowers a segmentation's score, regardless of its neighbours.
        prune_threshold = -2 * max(self.transitions.max(), 0)
        candidates_by_start = defaultdict(list)
        for candidates in batches:
            scores = self.scores(candidates)
            for index, label in zip(*np.nonzero(scores > prune_threshold), strict=True):
                start = int(candidates.starts[index])
                candidates_by_start[start].append(
                    (
                        scores[index, label],
                        int(label),
                        start + int(candidates.lengths[index]),
                    )
                )

        # Track the best path whose segments all end before the boundary, and the best path per end position and label.
        best_path = _Path(0.0)
        paths_by_end = defaultdict(dict)
        for boundary in sorted(
            candidates_by_start.keys()
            | {end for options in candidates_by_start.values() for _, _, end in options}
        ):
            adjacent_paths = paths_by_end.pop(boundary, {})
            for score, label, end in candidates_by_start.get(boundary, ()):
                predecessors = [
                    (path.score + self.transitions[prev_label, label], path)
                    for prev_label, path in adjacent_paths.items()
                ]
                prefix_score, prev_path = max(
                    [(best_path.score, best_path), *predecessors],
                    key=lambda entry: entry[0],
                )
                if (
                    label not in paths_by_end[end]
                    or prefix_score + score > paths_by_end[end][label].score
                ):
                    paths_by_end[end][label] = _Path(
                        prefix_score + score, (label, boundary, end), prev_path
                    )
            best_path = max(
                [best_path, *adjacent_paths.values()], key=lambda path: path.score
            )

        segments = []
        while best_path.segment:
            segments.append(best_path.segment)
            best_path = best_path.before
        return segments[::-1]
