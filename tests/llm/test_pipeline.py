"""Test the corpus pipeline stages and each query's handling of empty input."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support.compare import collect_rows
from tests.support.sessions import run_cases_concurrently
from tickloom.llm import quality_rules, queries, settings
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.quality_ranker import with_features
from tickloom.llm.secret_scan import find_secrets
from tickloom.llm.token_counts import count_tokens, load_encoder
from tickloom.session import materialize

EXPECTED_SCHEMAS = {
    queries.source_mixture: "doc_id bigint, text string, lang string, source string",
    queries.license_scan: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, "
    "n_items bigint, items_sha256 string, contaminated boolean",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.secret_findings: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    corpus_pipeline.run: "doc_id bigint, text string, lang string, source string",
}


@pytest.fixture(scope="module")
def without_rows(request, spark, tmp_path_factory):
    sf_dir = corpus.write_corpus(tmp_path_factory.mktemp("no-corpus"))
    return run_cases_concurrently(
        request, lambda query: materialize(query(spark, sf_dir))
    )


@pytest.mark.parametrize("case", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(without_rows, case):
    result_df = without_rows[case].result()
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(EXPECTED_SCHEMAS[case])
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    ("operator", "result_column"),
    [
        (scan_licenses, "notices"),
        (find_secrets, "secrets"),
        (with_features, "features"),
        (quality_rules.measure, "n_words"),
        (lambda docs: count_tokens(docs, load_encoder(settings.TOKENIZER)), "n_tokens"),
    ],
)
def test_operators_overwrite_result_column_and_preserve_others(
    spark, operator, result_column
):
    rows = corpus.edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    result_df = materialize(operator(docs.selectExpr("*", f"'old' AS {result_column}")))
    assert result_df.columns.count(result_column) == 1 and result_df.count() == len(
        rows
    )
    assert dict(result_df.dtypes)[result_column] != "string"
    corpus.assert_conflicting_columns_preserved(result_df)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The token below is a fake credential.
    clean_texts = [corpus.generate_prose(100 + n, 200) for n in range(60)]
    dirty_texts = [
        clean_texts[0].replace(" ", "$$$ "),
        f"{clean_texts[1]} and a little more",
        f"{corpus.generate_prose(5)} {corpus.generate_prose(6, 12)}",
        f"{corpus.generate_prose(7)} token=made-up-value",
    ]
    rows = (
        corpus.make_document_rows(clean_texts)
        + corpus.make_document_rows(dirty_texts, 100)
        + corpus.edge_case_rows()
    )
    sf_dir = corpus.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, corpus.generate_prose(6))]
    )
    docs = corpus.with_conflicting_columns(
        queries.read_table(spark, sf_dir, "documents")
    )
    input_dtypes = docs.dtypes
    ids = [row[0] for row in rows]
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_dtypes
        removed_by_stage[name], ids = ids, [
            doc_id for (doc_id,) in collect_rows(docs, "doc_id")
        ]
        for doc_id in ids:
            removed_by_stage[name].remove(doc_id)
    assert {
        name: sorted(removed_ids, key=str)
        for name, removed_ids in removed_by_stage.items()
    } == {
        "quality_rules": [100, 9000, 9001, 9002, 9003, 9004, 9006, 9007, None],
        "near_duplicates": [101, 9100, 9100],
        "decontamination": [102],
        "secret_scan": [],
    }
    redacted = f"{corpus.generate_prose(7)} token=[SECRET]"
    assert collect_rows(docs.where("doc_id = 103"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]

    mixture_df = materialize(corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir))
    assert set(collect_rows(mixture_df, "doc_id", "text")) <= set(
        collect_rows(docs, "doc_id", "text")
    )
    corpus.assert_conflicting_columns_preserved(mixture_df)


def make_filter_stages(on_stage):
    """Build four stages that each call ``on_stage`` and drop the row whose ID is the stage index."""

    def run_stage(stage_index, spark, docs, sf_dir):
        on_stage(stage_index, docs)
        return docs.where(docs.doc_id != stage_index)

    return [
        (f"drop_{stage_index}", partial(run_stage, stage_index))
        for stage_index in range(4)
    ]


def test_run_retains_only_previous_stage_output(spark, tmp_path, monkeypatch):
    sf_dir = corpus.write_corpus(
        tmp_path, documents=corpus.make_document_rows(list("abcde"))
    )
    input_paths, exists_by_stage = [], []

    def on_stage(stage_index, docs):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])

    monkeypatch.setattr(corpus_pipeline, "STAGES", make_filter_stages(on_stage))
    assert collect_rows(corpus_pipeline.run(spark, sf_dir), "doc_id") == [(4,)]
    assert exists_by_stage[-1] == [True, False, False, True]


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    sf_dir = corpus.write_corpus(
        tmp_path, documents=corpus.make_document_rows(list("abcde"))
    )
    stage_calls = []

    def on_stage(stage_index, docs):
        stage_calls.append(stage_index)
        if stage_calls == [0, 1, 2]:
            raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", make_filter_stages(on_stage))
    resume = partial(
        corpus_pipeline.run_keeping_stages, spark, sf_dir, str(tmp_path / "stages")
    )
    with pytest.raises(RuntimeError, match="stopped"):
        resume()
    assert (
        collect_rows(resume(), "doc_id") == collect_rows(resume(), "doc_id") == [(4,)]
    )
    assert stage_calls == [0, 1, 2, 2, 3]


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (queries.secret_findings, 0),
        (
            lambda spark, sf_dir: quality_rules.measure(
                queries.read_table(spark, sf_dir, "documents")
            ),
            0,
        ),
        (queries.license_scan, 1),
        (queries.token_counts, 1),
        (queries.benchmark_contamination, 1),
    ],
)
def test_filtered_scans_avoid_shuffles_and_duplicate_udf_evaluation(
    spark, small_dir, capsys, query, python_steps
):
    result_df = query(spark, small_dir)
    result_df.where(result_df[result_df.columns[-1]].isNotNull()).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and len(re.findall("EvalPython|MapIn", plan)) == python_steps
    )
