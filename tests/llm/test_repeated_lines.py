"""Lines that repeat across documents, against plain SQL and Python."""

import hashlib
import os

import compare
import pytest

from svcpulse.llm import repeated_lines

SPACES = " \t\n\x0b\f\r"


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


@pytest.fixture
def rows():
    """Made-up documents: shared lines in other case and spacing, short lines, repeats inside one text, odd texts."""
    common = "Every page has this line"
    return [
        (9, f"{common}\nonly here, once more\nok"), (3, f"ok\n  {common.upper()} \t\n\nonly there, once more\n{common}"),
        (4, None), (5, ""), (6, common), (7, f"{common}\n{common}\nonly there, once more\nlast"), (8, "ÄÖÜ ÄÖÜ ÄÖÜ\nok"), (10, "äöü äöü äöü\nÄÖÜ ÄÖÜ ÄÖÜ"),
    ]


def _expected(rows):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[_key(line)] = min(i, first.get(_key(line), i))
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or first[_key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("frequent", [1, 1000])
def test_lines_stay_in_their_first_document(spark, rows, frequent, monkeypatch):
    # with one frequent key, most repeats go through the sorted partitions
    monkeypatch.setattr(repeated_lines, "FREQUENT_KEYS", frequent)
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, n_lines string")
    found = repeated_lines.without_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_lines_", "n_dropped"]
    assert {r["doc_id"]: (r["n_lines_"], r["n_dropped"], r["text"] or "") for r in found.collect()} == _expected(rows)


def test_bitmaps_are_run_lengths(spark, rows):
    found = {r["doc_id"]: (r["n_dropped"], r["flips"]) for r in repeated_lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {6: (1, [0, 1]), 7: (3, [0, 3]), 9: (1, [0, 1]), 10: (1, [1, 2])}


def test_repeated_and_null_ids(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(1, line), (1, line), (1, f"{line}\nx"), (None, f"x\n{line}"), (None, f"x\n{line}")], "doc_id long, text string")
    found = sorted(r["text"] for r in repeated_lines.without_repeated_lines(docs).collect())
    assert found == sorted([line, line, f"{line}\nx", "x", "x"])
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_documents_equal_sql(spark, sf0001):
    compare.assert_same(repeated_lines.document_lines(spark, sf0001), sf0001, repeated_lines.DOCUMENT_LINES_SQL, ordered=False)
    row = repeated_lines.document_lines(spark, sf0001).where("n_dropped = 0").first()
    text = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).where(f"doc_id = {row['doc_id']}").first()["text"]
    assert row["kept_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
