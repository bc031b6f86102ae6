"""Tag spans in texts of any length with a character-level LSTM and a CRF.

The network processes text in overlapping windows. Each character is scored by the window that
gives it the most context. Viterbi decoding then finds a single path over the whole text, so a span
may cross any number of windows.

Tags use the BIO scheme: 0 is outside any span, and ``2k + 1`` and ``2k + 2`` begin and continue a
span of kind ``k``. Texts are encoded with one byte per code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm import crf
from tickloom.llm.lstm import HIDDEN_UNITS, Network

Span = tuple[str, int, int]
Example = tuple[bytes, Sequence[Span]]

TRAINING_STEPS = 1000

# Number of characters scored per window, and number of context characters on each side.
WINDOW_CORE, WINDOW_MARGIN = 400, 24

_WINDOWS_PER_BATCH = 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 32


@dataclass(frozen=True)
class Tagger:
    """A trained network and the span kinds it predicts."""

    kinds: tuple[str, ...]
    network: Network

    def _doubtful(
        self, characters: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions that may be inside a span, and their emission scores."""
        padded = np.pad(characters, WINDOW_MARGIN, constant_values=ord("\n"))
        windows = sliding_window_view(padded, stride + 2 * WINDOW_MARGIN)[::stride]
        margins = crf.outside_margins(self.network.transitions)
        positions, emissions = [], []
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // _WINDOWS_PER_BATCH)
        ):
            scores = self.network.emissions(windows[batch].T, margin=WINDOW_MARGIN)
            is_candidate = np.zeros((stride, len(batch)), bool)
            for tag in range(1, len(margins)):
                is_candidate |= scores[:, tag] + margins[tag] >= scores[:, 0]
            window, step = np.divmod(np.flatnonzero(is_candidate.T), stride)
            positions.append(batch[window] * stride + step)
            emissions.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(emissions)

    def tag(
        self, texts: Sequence[bytes], stride: int = WINDOW_CORE
    ) -> list[list[Span]]:
        """Tag each text independently and return its spans as ``(kind, start, end)``."""
        sizes = np.array([len(text) for text in texts])
        padded_sizes = -(-(sizes + WINDOW_MARGIN) // stride) * stride
        text_offsets = np.cumsum(padded_sizes) - padded_sizes
        joined = b"".join(
            text.ljust(size, b"\n") for text, size in zip(texts, padded_sizes)
        )
        positions, emissions = self._doubtful(np.frombuffer(joined, np.uint8), stride)
        text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        is_text = positions < (text_offsets + sizes)[text_indices]
        positions = positions[is_text]
        emissions = emissions[is_text]
        text_indices = text_indices[is_text]

        # The best path has the outside tag everywhere else, so candidate runs decode independently.
        is_run_start = np.diff(positions, prepend=-2) > 1
        bounds = np.append(np.flatnonzero(is_run_start), len(positions))
        tags = crf.viterbi_decode(emissions, bounds, self.network.transitions)
        kind_ids = (tags - 1) // 2
        segment_starts = np.flatnonzero(
            is_run_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        )
        spans: list[list[Span]] = [[] for _ in texts]
        for index, length in zip(
            segment_starts, np.diff(segment_starts, append=len(tags)).tolist()
        ):
            if tags[index]:
                start = int(positions[index] - text_offsets[text_indices[index]])
                spans[text_indices[index]].append(
                    (self.kinds[kind_ids[index]], start, start + length)
                )
        return spans


def train_tagger(
    examples: Sequence[Example],
    steps: int = TRAINING_STEPS,
    hidden_units: int = HIDDEN_UNITS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on texts with labeled spans. If spans overlap, only the first is used."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    joined = b"\n".join(text for text, _ in examples).ljust(_TRAINING_WINDOW, b"\n")
    characters = np.frombuffer(joined, np.uint8)
    tags = np.zeros(len(joined), np.uint8)
    offset = 0
    for text, spans in examples:
        text_tags = tags[offset : offset + len(text)]
        for kind, start, end in spans:
            if 0 <= start < end <= len(text) and not text_tags[start:end].any():
                text_tags[start:end] = 2 * kinds.index(kind) + 2
                text_tags[start] -= 1
        offset += len(text) + 1

    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        starts = rng.integers(len(joined) - _TRAINING_WINDOW + 1, size=_TRAINING_BATCH)
        positions = starts + np.arange(_TRAINING_WINDOW)[:, None]
        return characters[positions], tags[positions]

    network = Network.untrained(2 * len(kinds) + 1, hidden_units, rng)
    network.train(sample_batch, steps)
    return Tagger(kinds, network)
