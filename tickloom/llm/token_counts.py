"""Compute exact token counts for texts of any length by resynchronizing overlapping chunks.

Tokenizer time and memory grow superlinearly with input size, so long texts are encoded in
overlapping chunks. Tokens at a chunk's edges may differ from those of the full text, so two chunks
are spliced only at a shared token boundary that the tokenizer is guaranteed to produce in any
context. If there is no such boundary, the overlap is doubled until one is found or the text ends.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from tickloom.llm.texts import with_text_fields

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 64

_SCHEMA = "n_bytes long, n_tokens long, n_chunks long, n_widenings long"

# Number of characters checked on each side of a boundary. Both chunks must contain them.
_CONTEXT = 4

Offsets = list[tuple[int, int]]


class SentencePieceEncoder:
    """An encoder backed by a SentencePiece model."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._joinable = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def offsets(self, text: str) -> Offsets:
        return self._model.encode(text, out_type="offset_mapping")["offsets"]

    def is_stable(self, context: str) -> bool:
        """Check that no piece contains the boundary's character pair, so no token can span it."""
        escaped = context.replace(" ", "▁")
        is_normalized = self._model.normalize(context).endswith(escaped)
        return (
            is_normalized and escaped[_CONTEXT - 1 : _CONTEXT + 1] not in self._joinable
        )


class WordEncoder:
    """An encoder backed by a ``tokenizers`` model that encodes each word independently."""

    def __init__(self, path: str) -> None:
        self._model = tokenizers.Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder()
        self._splits_at_spaces = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("two words")) > 1
            and not any(" " in token.content.strip() for token in added_tokens.values())
        )

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def offsets(self, text: str) -> Offsets:
        return self._model.encode(text, add_special_tokens=False).offsets

    def is_stable(self, context: str) -> bool:
        """Check for a word boundary (one space between two letters), which no token can span."""
        trigrams = (context[i - 1 : i + 2] for i in (_CONTEXT - 1, _CONTEXT))
        return self._splits_at_spaces and any(
            middle == " " and (before + after).isalpha()
            for before, middle, after in trigrams
        )


Encoder = SentencePieceEncoder | WordEncoder


def load_encoder(filename: str, folder: str | None = None) -> Encoder:
    """Load a ``.model`` or ``.json`` tokenizer from ``folder`` (default: ``$TOKENIZER_DIR``).

    Only the driver reads the file; the model is serialized and sent to executors with the tasks.
    """
    path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"no tokenizer at {path}; name its folder or set TOKENIZER_DIR"
        )
    return WordEncoder(path) if path.endswith(".json") else SentencePieceEncoder(path)


@dataclass(frozen=True)
class _Chunk:
    """Token offsets for the substring ``text[start:end]``."""

    start: int
    end: int
    offsets: Offsets

    def tokens_before(self, position: int) -> int | None:
        """Return the number of tokens before a text position, or None if no token starts there."""
        index = bisect_left(self.offsets, position - self.start, key=itemgetter(0))
        found = (
            index < len(self.offsets)
            and self.offsets[index][0] == position - self.start
        )
        return index if found else None


def _find_splice_point(
    encoder: Encoder, text: str, left: _Chunk, right: _Chunk
) -> int | None:
    for position in range(right.start + _CONTEXT, left.end - _CONTEXT + 1):
        if encoder.is_stable(text[position - _CONTEXT : position + _CONTEXT]):
            if None not in (
                left.tokens_before(position),
                right.tokens_before(position),
            ):
                return position
    return None


def count_tokens_chunked(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> tuple[int, int, int]:
    """Return the number of tokens, chunks and overlap widenings for one text."""
    if len(text) <= chunk_chars:
        return encoder.count(text), 1, 0

    def encode_chunk(start: int, end: int) -> _Chunk:
        return _Chunk(start, min(end, len(text)), encoder.offsets(text[start:end]))

    n_tokens, n_chunks, n_widenings = 0, 1, 0
    left = encode_chunk(0, chunk_chars)
    overlap_start = left.end - overlap_chars
    width = overlap_chars
    while left.end < len(text):
        right = encode_chunk(overlap_start, left.end + chunk_chars - overlap_chars)
        position = _find_splice_point(encoder, text, left, right)
        if position is None:
            width, n_widenings = 2 * width, n_widenings + 1
            left = encode_chunk(left.start, overlap_start + width)
        else:
            n_tokens += left.tokens_before(position) - right.tokens_before(position)
            left = right
            overlap_start = right.end - overlap_chars
            width = overlap_chars
            n_chunks = n_chunks + 1
    return n_tokens + len(left.offsets), n_chunks, n_widenings


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, excluding BOS and EOS tokens.

    The count matches encoding the whole text at once, regardless of chunk size; ``n_chunks`` and
    ``n_widenings`` report how the text was chunked. A null or empty text has zero bytes and tokens.
    Invalid UTF-8 bytes are tokenized as replacement characters.
    """
    if not 2 * _CONTEXT <= overlap_chars <= chunk_chars // 2:
        raise ValueError(
            f"the overlap must be from {2 * _CONTEXT} characters to half a chunk"
        )

    def count_batch(texts: pa.Array) -> dict[str, object]:
        decoded = (
            raw.decode(errors="replace") for raw in texts.cast(pa.binary()).to_pylist()
        )
        counts = (
            count_tokens_chunked(encoder, text, chunk_chars, overlap_chars)
            for text in decoded
        )
        columns = dict(zip(("n_tokens", "n_chunks", "n_widenings"), zip(*counts)))
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), **columns}

    return with_text_fields(docs, count_batch, _SCHEMA)
