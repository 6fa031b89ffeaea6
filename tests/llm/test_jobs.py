"""Whole jobs over a folder of tables: odd rows, and tables without any row."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from svcpulse.llm import bpe, language, licenses, line_quality, mixing, near_texts, near_vectors, ngram_lm, rules, token_files

VECTORS = "vec_id long, embedding array<float>, label int"
JOBS = [
    bpe.document_tokens, language.document_languages, licenses.document_licenses, line_quality.document_quality, mixing.document_mix,
    near_texts.document_duplicates, near_vectors.embedding_duplicates, ngram_lm.document_scores, rules.document_rules, token_files.document_files,
]


def _folder(path, docs, labels, vectors) -> str:
    for name, table in (("documents", docs), ("labels", labels), ("embeddings", vectors)):
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def odd_folder(spark, docs, labels, tmp_path_factory):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, None, None), (3, [], 1)], VECTORS)
    return _folder(tmp_path_factory.mktemp("odd"), docs, labels, vectors)


@pytest.fixture(scope="module")
def empty_folder(spark, docs, labels, tmp_path_factory):
    return _folder(tmp_path_factory.mktemp("empty"), docs.limit(0), labels.limit(0), spark.createDataFrame([], VECTORS))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_give_each_row_a_result(spark, odd_folder, empty_folder, docs, job):
    rows = 4 if job is near_vectors.embedding_duplicates else docs.count()
    assert job(spark, odd_folder).count() == rows
    assert job(spark, empty_folder).collect() == []


def test_pipeline_keeps_clean_documents_once(spark, odd_folder, texts):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    rows = corpus_pipeline.run(spark, odd_folder).where("doc_id IS NOT NULL").collect()
    found = {r["doc_id"] for r in rows}
    # junk, fragments and texts without words go; one of each pair of copies stays
    assert not {42, 43, 44, 45, 46, 48, 49} & found
    assert len({0, 40} & found) <= 1 and len({3, 41} & found) <= 1
    assert len(found & set(range(40))) > 20
    assert all(r["ids"] == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids for r in rows)


def test_pipeline_stages_take_tables_without_rows(spark, docs, empty_folder):
    none = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, empty_folder).count() == 0, name
