"""Run vectorized text processing inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickloom.llm.rows import text_or_empty, with_struct_fields

# Maps a batch of texts to named columns with one value per text.
TextBatchFunction = Callable[[pa.Array], Mapping[str, object]]

SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

# Byte translation tables applied before splitting on whitespace. Both lowercase A-Z;
# LOWERCASE_ALNUM_TABLE also replaces non-alphanumeric ASCII characters with spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
LOWERCASE_ALNUM_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and integer values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``limit`` by less than their last item's size."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def group_structs_by_text(
    text_indices: np.ndarray, n_texts: int, **fields: object
) -> pa.Array:
    """Build one list of structs per text. The fields must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def get_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data.to_pybytes()[: bounds[-1]], bounds


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat array of the words in a batch of texts; text ``i`` starts at ``bounds[i]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Split texts into words after applying ``LOWERCASE_TABLE`` or ``LOWERCASE_ALNUM_TABLE``."""
        data, offsets = get_utf8_buffer(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.translate(translation_table)),
        ]
        normalized = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        token_lists = pc.ascii_split_whitespace(normalized)
        tokens = token_lists.values.view(pa.large_binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        bounds = token_lists.offsets.to_numpy().astype(np.int64)
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), bounds)
        return cls(tokens.filter(is_word), bounds - n_empty_before)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1

    def spaced_out(
        self, codes: np.ndarray, padding: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes with ``padding`` zeros after each text, and the updated bounds."""
        bounds = self.bounds + padding * np.arange(len(self.bounds))
        padded = np.zeros(bounds[-1], codes.dtype)
        padded[np.arange(len(codes)) + padding * self.owner] = codes
        return padded, bounds


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))


def make_text_udf(
    spark: SparkSession,
    batch_fn: TextBatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that maps non-null texts to structs matching ``schema``.

    Each call to ``batch_fn`` receives about ``slice_bytes`` of whole texts, to bound memory usage.
    """
    limit_arrow_batch_size(spark)
    return_type = DataType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = split_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        batches = (
            pa.record_batch(dict(batch_fn(texts[s])), arrow_schema) for s in slices
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(process_batch, return_type)


def with_text_fields(
    docs: DataFrame, batch_fn: TextBatchFunction, schema: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from each text, without a shuffle."""
    return with_struct_fields(
        docs, make_text_udf(docs.sparkSession, batch_fn, schema)(text_or_empty())
    )
