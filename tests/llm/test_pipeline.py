"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from rosterline.llm import plans
from rosterline.session import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    edit_words,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    split_words,
)


def with_length(docs):
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, ""))
    return results


@pytest.fixture(scope="module")
def planted(spark):
    """Build a corpus in which documents 0-9 exercise the pipeline stages and the rest are clean."""
    original = make_text("original", 200)
    passage = make_text("passage", 55)
    texts = [
        None,
        "12 + 3",
        original,
        original,
        edit_words(original, 90),
        f"{make_text(5, 80)} {passage}",
    ]
    texts += [
        f"{passage}\n{make_text(6, 80)}",
        passage,
        f"{make_text(8, 80)} {passage[:200]}",
        make_text(9, 3),
    ]
    texts += [make_text(seed, 60) for seed in range(10, 60)]
    return with_length(
        make_documents_df(
            spark, [(n, text, "en", "ab"[n % 2]) for n, text in enumerate(texts)]
        )
    )


@pytest.fixture(scope="module")
def results(spark, planted):
    return stage_results(spark, planted)


def test_each_stage_transforms_previous_stage_output(planted, results, tokenizer):
    input_texts = {row.doc_id: row.text for row in planted.collect()}
    filtered, deduped, trimmed, mixed, encoded = (
        result.collect() for result in results.values()
    )

    assert all(
        result.columns == planted.columns for result in list(results.values())[:-1]
    )
    assert set(input_texts) - {row.doc_id for row in filtered} == {0, 1}
    assert set(input_texts) - {row.doc_id for row in deduped} == {0, 1, 3, 4}
    expected = {
        n: text for n, text in input_texts.items() if n not in (0, 1, 3, 4, 7)
    } | {6: make_text(6, 80)}
    assert {row.doc_id: (row.text, row.n_chars) for row in trimmed} == {
        n: (text, len(text)) for n, text in expected.items()
    }

    def count_words(rows, sources):
        return sum(len(split_words(row.text)) for row in rows if row.source in sources)

    assert set(mixed) <= set(trimmed) and count_words(mixed, "a") == 2 * count_words(
        trimmed, "a"
    )
    assert count_words(mixed, "ab") == pytest.approx(
        1.5 * count_words(trimmed, "ab"), abs=135
    )
    vocab = tokenizer.spellings.to_pylist()
    decoded = [
        (row.doc_id, b"".join(vocab[token_id] for token_id in row.token_ids).decode())
        for row in encoded
    ]
    assert to_multiset(decoded) == to_multiset([row[:2] for row in mixed]) and all(
        row.decodes_exactly for row in encoded
    )


def test_output_is_unchanged_by_task_retries(spark, planted, results, monkeypatch):
    @F.udf("bigint")
    def fail_first_attempt(doc_id):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")
        return doc_id

    docs = materialize(planted.coalesce(2))
    monkeypatch.setattr(
        plans,
        "documents",
        lambda *_: docs.withColumn("doc_id", fail_first_attempt("doc_id")),
    )
    assert sorted(corpus_pipeline.run(spark, "").collect()) == sorted(
        results["bpe_encoding"].collect()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, rows):
    docs = with_conflicting_columns(with_length(make_documents_df(spark, rows)))
    *intermediate_dfs, encoded_df = stage_results(spark, docs).values()

    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert {(row.decodes_exactly, row.result) for row in encoded_df.collect()} == (
        {(True, "mine")} if rows else set()
    )


def test_guide_example_runs(spark, planted, tmp_path):
    guide = Path(corpus_pipeline.__file__).parent / "docs" / "corpus.md"
    (example,) = re.findall(
        r"```python\n(.*?)```", guide.read_text(encoding="utf-8"), re.DOTALL
    )
    planted.write.parquet(str(tmp_path / "documents.parquet"))
    exec(example, {"spark": spark, "root": tmp_path})
    assert spark.read.parquet(str(tmp_path / "shards")).count() > 40
