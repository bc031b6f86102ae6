"""Test the shared word tokenizer, array expressions and sampling."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from tests.llm.corpus import lower, plain_words, spaced_words
from tests.support.compare import collect_rows
from tickloom.llm.expressions import count_at_most, covered_length, prefix_scan
from tickloom.llm.rows import bounded_sample
from tickloom.llm.texts import LOWERCASE_ALNUM_TABLE, LOWERCASE_TABLE, TokenizedTexts


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\x0b\x1c\x00\x7f_.aZ9É\u00a0😀", max_size=12), min_size=1)
)
def test_tokenization_matches_regex_reference(texts):
    for translation_table, split in (
        (LOWERCASE_ALNUM_TABLE, plain_words),
        (LOWERCASE_TABLE, spaced_words),
    ):
        tokenized = TokenizedTexts.of(pa.array(texts)[1:], translation_table)
        words = [word.decode() for word in tokenized.values.to_pylist()]
        actual = [words[start:end] for start, end in pairwise(tokenized.bounds)]
        assert actual == [split(lower(text)) for text in texts[1:]]


def test_array_expressions_match_python_reference_across_lengths(spark):
    arrays = [
        sorted(random.Random(size).choices(range(60), k=size)) for size in range(35)
    ]
    values = col("values")
    spans = transform(
        values, lambda v: struct(v.alias("start"), (v + v % 5).alias("end"))
    )
    result_df = spark.createDataFrame(zip(arrays), "values array<long>").select(
        prefix_scan(values, lambda current, previous: current + previous),
        count_at_most(values, lit(30)),
        covered_length(spans),
    )
    for row, array in zip(collect_rows(result_df), arrays, strict=True):
        covered = {
            position for value in array for position in range(value, value + value % 5)
        }
        assert row == (
            list(accumulate(array)),
            sum(v <= 30 for v in array),
            len(covered),
        )


def test_bounded_sample_is_independent_of_partitioning(spark):
    input_df = spark.range(5000)
    first, second = (
        collect_rows(bounded_sample(df, 40, "id"))
        for df in (input_df, input_df.repartition(3))
    )
    assert len(first) == 40 and first == second
