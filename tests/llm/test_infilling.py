"""Fill-in-the-middle examples, against a plain rebuild of every text."""

import hashlib

import pytest

from svcpulse.llm import infilling


def _plainly(doc_id, text):
    """Form, cuts and output of a document, without pieces."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture
def marked(spark, docs):
    """The corpus, texts with marks, and texts whose ends look like marks; made up for the test."""
    more = [(100 + i, t) for i, t in enumerate(["has <M> in it", "<S", "S><P", "<<<P>", "x<", "é" * 3, "<P" * 50_000])]
    return docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))


@pytest.mark.parametrize("size", [3, infilling.PIECE])
def test_outputs_and_restored_texts(marked, size, monkeypatch, tmp_path):
    monkeypatch.setattr(infilling, "PIECE", size)
    rows = [(r["doc_id"], r["text"]) for r in marked.where("length(text) < 1000 OR text IS NULL OR doc_id > 100").collect()]
    few = marked.sparkSession.createDataFrame([r for r in rows if size > 3 or len(r[1] or "") < 1000], "doc_id long, text string")
    want = sorted(((i, len(t or ""), *_plainly(i, t)) for i, t in few.collect()), key=str)
    got = infilling.infilling_texts(few).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "text").collect()
    assert sorted((tuple(r) for r in got), key=str) == want
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    few.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    found = infilling.document_infilling(few.sparkSession, str(tmp_path)).select("doc_id", "output_sha256", "restored_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, digest(_plainly(i, t)[3]), digest(t)) for i, t in few.collect()), key=str)


def test_no_documents(marked):
    assert infilling.infilling_texts(marked.limit(0)).collect() == []
