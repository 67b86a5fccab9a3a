"""End-to-end tests for the documents-to-tokens pipeline, on a corpus with injected defects."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, generate_prose
from tests.support import list_parquet_files, collect_sorted_rows, stopped_at

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def corpus(table, tmp_path):
    """Return a factory that writes a data directory of texts, labels and benchmark items."""

    def write_corpus(texts: list[tuple], labels=(), items=()) -> str:
        rows = [(i, text, None, "web", text and len(text) or 0) for i, text in texts]
        tables = {
            "documents": table(DOCUMENTS_SCHEMA, rows),
            "labels": table("doc_id bigint, quality int", labels),
            "benchmark": table("item_id bigint, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/data/{name}.parquet")
        return f"{tmp_path}/data"

    return write_corpus


def test_each_stage_removes_its_defect_and_interrupted_run_resumes(
    spark, corpus, tmp_path, tokenizer_path
):
    clean = {doc_id: generate_prose(doc_id, 100 + 9 * doc_id) for doc_id in range(100)}
    low_quality = {
        doc_id: generate_prose(doc_id, doc_id).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    duplicates = {200: clean[5], 201: f"{clean[99]} ka."}
    unprefixed = {300: generate_prose(300, 200), 301: generate_prose(301, 200)}
    prefixed = {
        doc_id: f"{generate_prose(999, 51)} {text}"
        for doc_id, text in unprefixed.items()
    }
    contaminated = {400: f"{generate_prose(400, 200)} {generate_prose(888, 12)}"}
    texts = clean | low_quality | duplicates | prefixed | contaminated
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = corpus(list(texts.items()), labels, [(1, generate_prose(888, 12))])
    work_dir = tmp_path / "work"

    with stopped_at(corpus_pipeline, "remove_repeats"):
        corpus_pipeline.run(spark, data_dir, str(work_dir))
    files_before_resume = list_parquet_files(work_dir)
    tokens_df = corpus_pipeline.run(spark, data_dir, str(work_dir))
    assert files_before_resume and files_before_resume < list_parquet_files(work_dir)

    expected = [
        clean | rest
        for rest in (
            duplicates | prefixed | contaminated,
            prefixed | contaminated,
            unprefixed | contaminated,
            unprefixed,
        )
    ]
    for (name, _), expected_texts in zip(corpus_pipeline.STAGES, expected):
        output_df = spark.read.parquet(f"{work_dir}/{name}")
        assert (
            output_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        actual = collect_sorted_rows(output_df, "doc_id", "text", "n_chars")
        assert actual == [
            (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
        ], name
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert collect_sorted_rows(tokens_df, "doc_id", "token_ids") == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected[-1].items()
    ]
    assert all(
        row.decoded_text == tokenizer.decode(row.token_ids)
        for row in tokens_df.collect()
    )


def test_all_stages_handle_edge_case_rows(spark, corpus):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, corpus(make_edge_case_rows(20_000))
        ).collect()
    ]
    # Dropped IDs: 1 and 2 (no words, same as 0), 9 (one repeated word) and one duplicate of 100.
    assert sorted(ids, key=str) == sorted(
        [0, *range(3, 9), 10, 100, 101, 101, None, None], key=str
    )


def test_empty_corpus_returns_no_tokens(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus([]))
    assert tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_text"]
    assert tokens_df.count() == 0
