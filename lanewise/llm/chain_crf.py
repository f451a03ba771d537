"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

from lanewise.llm.common.batches import lengths_to_offsets, offsets_to_segment_ids


class Posterior(NamedTuple):
    """Marginal label probabilities per position, and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute the exact posterior of the sequences delimited by ``offsets``.

    ``scores`` has one row of log potentials per position, and ``transitions[a, b]`` is the log
    potential of label ``b`` following ``a``. Positions are packed in time-major order, longest
    sequence first, so that one matrix multiplication advances all active sequences.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    timesteps = np.arange(len(scores)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(timesteps))
    packed_idx = (
        step_offsets[timesteps]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    )
    step_offsets = step_offsets.tolist()
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]

    transition_potentials = np.exp(transitions - transitions.max()).astype(scores.dtype)
    potentials = np.empty_like(scores)
    potentials[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ones = np.ones((len(transition_potentials), 1), scores.dtype)

    forward = potentials / (potentials @ ones)
    for prev, curr in step_slices:
        unnormalized = (forward[prev] @ transition_potentials) * potentials[curr]
        forward[curr] = unnormalized / (unnormalized @ ones)

    backward = np.ones_like(scores)
    pairwise_sums = np.zeros_like(transition_potentials)
    for prev, curr in reversed(step_slices):
        weighted_backward = potentials[curr] * backward[curr]
        backward_message = weighted_backward @ transition_potentials.T
        normalizer = (forward[prev] * backward_message) @ ones
        backward[prev] = backward_message / normalizer
        pairwise_sums += forward[prev].T @ (weighted_backward / normalizer)

    return Posterior(
        (forward * backward)[packed_idx], pairwise_sums * transition_potentials
    )
