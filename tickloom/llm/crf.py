"""A linear-chain conditional random field (CRF) for tagging. Tag 0 means "outside any span"."""

from __future__ import annotations

import numpy as np


def loss_and_slopes(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its emission and transition gradients.

    ``emissions`` has shape (steps, tags, sequences), and ``tags`` has shape (steps, sequences).
    """
    num_steps, num_tags, _ = emissions.shape
    max_emission = emissions.max(axis=1, keepdims=True)
    potentials = np.exp(emissions - max_emission)
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scale = np.ones_like(max_emission)
    for step in range(num_steps):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    weighted_backward = potentials / scale
    for step in range(num_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ weighted_backward[step]
        weighted_backward[step - 1] *= backward[step - 1]

    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(emissions.dtype)
    observed_counts = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 2], [0, 2]))
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], weighted_backward[1:], ([0, 2], [0, 2])
    )
    loss = (
        (np.log(scale) + max_emission).sum()
        - (one_hot * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts


def outside_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum transition score gain over the outside tag for any two neighbours.

    If the outside tag's emission exceeds every other tag's by more than that tag's margin, the
    outside tag is guaranteed to be on the best path.
    """
    incoming_margin = (transitions - transitions[:, :1]).max(axis=0)
    return incoming_margin + (transitions - transitions[:1]).max(axis=1)


def certainty_loss(
    emissions: np.ndarray, margins: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed per-position cross-entropy, with outside-tag margins, and its gradient.

    Adding this term to the loss trains the outside tag to win by ``margins`` on text outside any
    span, leaving few positions to decode.
    """
    one_hot = tags[:, None] == np.arange(len(margins))[:, None]
    adjusted_logits = emissions + one_hot[:, :1] * margins[:, None]
    probs = np.exp(adjusted_logits - adjusted_logits.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    return -float(np.log(probs[one_hot] + 1e-30).sum()), probs - one_hot


def viterbi_decode(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of segments, each bounded by two outside tags.

    ``emissions`` has one row per position, and segment ``i`` spans ``bounds[i]:bounds[i + 1]``.
    """
    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[:-1][longest_first]
    lengths = np.diff(bounds)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step, num_active in enumerate(active_counts):
        scores = best_scores[:num_active, :, None] + transitions
        positions = starts[:num_active] + step
        backpointers[positions] = scores.argmax(axis=1)
        best_scores[:num_active] = scores.max(axis=1) + emissions[positions]

    tags = np.zeros(len(emissions), np.int64)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, -1, -1):
        num_active = active_counts[step]
        positions = starts[:num_active] + step
        tags[positions] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags
