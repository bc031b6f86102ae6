"""Test that chunked token counts match the counts from encoding each text in full."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm import queries, settings
from tickloom.llm.token_counts import count_tokens, load_encoder, count_tokens_chunked

TEXT_FRAGMENTS = (
    *(
        "the ",
        "ing",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "a" * 30,
        "=" * 40,
        " " * 35,
        "1234",
        "it's ",
    ),
    *(
        "é",
        "e\u0301",
        "ﬁ",
        "漢字",
        "😀",
        "🫠",
        "▁",
        "<s>",
        "<|endoftext|>",
        "\x00",
        "İ ",
        "Word, ",
    ),
)


@pytest.mark.parametrize(
    "name", [settings.TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_count_matches_full_text_count(name):
    encoder = load_encoder(name)
    total_splices = 0
    total_expansions = 0
    for text in corpus.random_texts(0, TEXT_FRAGMENTS, 150, 120):
        for chunk_chars, overlap_chars in ((16, 8), (61, 20)):
            n_tokens, n_chunks, n_expansions = count_tokens_chunked(
                encoder, text, chunk_chars, overlap_chars
            )
            assert n_tokens == encoder.count(text), text
            total_splices = total_splices + n_chunks - 1
            total_expansions = total_expansions + n_expansions
    assert total_splices > 100 and total_expansions > 100


def test_overlap_expands_until_stable_boundary_is_found():
    encoder = load_encoder(settings.TOKENIZER)
    text = "go " + "a" * 1001 + " on and on" * 100
    n_tokens, n_chunks, n_expansions = count_tokens_chunked(encoder, text, 100, 10)
    assert n_tokens == encoder.count(text) and n_chunks > 5 and n_expansions == 7


def test_query_counts_match_sentencepiece(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], settings.TOKENIZER)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = corpus.edge_case_rows() + corpus.make_document_rows(["7" * 4095, "7" * 4096])
    expected_counts = [
        (row[0], row[1] or "", len(model.encode(row[1] or ""))) for row in rows
    ]
    assert [count for *_, count in expected_counts[-2:]] == [4096, 4097]
    result_df = queries.token_counts(
        spark, corpus.write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"),
        [
            (doc_id, len(text.encode()), count, count > 4096)
            for doc_id, text, count in expected_counts
        ],
    )


def test_rejects_invalid_arguments():
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        load_encoder("absent.model")
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(None, None, chunk_chars=100, overlap_chars=51)
