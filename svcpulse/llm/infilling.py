"""Turn texts into fill-in-the-middle examples, and back.

A text is cut at two places that its id decides, and its parts are put in another order with
a mark before each, so that a model learns to fill the gap from both sides::

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain text                          (one in ten, and texts that are empty or hold a mark)

Texts travel as pieces of bounded length, each with its place in the output.  One shuffle
brings the pieces of a document together; sorted by place, they stream through whatever
reads the output, and sorted again by their place in the text, they restore it.  No task
holds a long text whole after it is cut.

A null text is an empty one, and a null id cuts like an id without digits.  Every row is a
document of its own, also where rows repeat.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
# Order of the parts in the text.
HOME = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
# Percent of documents that are transformed, and percent of those that begin with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20
SEED = 1
# Characters of a piece.
PIECE = 1 << 14

# Characters that a task holds at most before it passes pieces on.
HELD = 1 << 22

# What every piece tells about its document.
DOCUMENT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{DOCUMENT}, place long, piece string"
DOCUMENT_COLUMNS = 6
_DOCUMENT = [("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_PIECES = pa.schema([*_DOCUMENT, ("place", pa.int64()), ("piece", pa.string())])
_TEXTS = pa.schema([*_DOCUMENT, ("text", pa.string())])
_DIGESTS = pa.schema([*_DOCUMENT, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def cut(doc_id: int | None, text: str, seed: int = SEED) -> tuple[str, int, int]:
    """Form of a document, and the characters before and up to the end of its middle."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= TRANSFORMED or any(m in text for m in MARKS):
        return "plain", 0, 0
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    return ("spm" if h[3] % 100 < SUFFIX_FIRST else "psm"), a, b


def arranged(text: str, form: str, a: int, b: int) -> Iterator[str]:
    """The output in pieces; a mark always begins one."""
    prefix, middle, suffix = (PREFIX, 0, a), (MIDDLE, a, b), (SUFFIX, b, len(text))
    order = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
    for mark, begin, end in order:
        yield mark + text[begin : min(begin + PIECE, end)]
        for at in range(begin + PIECE, end, PIECE):
            yield text[at : min(at + PIECE, end)]


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def infilling_pieces(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Output of every document in pieces: those of one ``row`` lie in one partition, by ``place``.

    Each piece carries its document's ``doc_id``, length ``n`` and ``form``, and the lengths
    of prefix and middle (null if plain)."""

    def pieces(batches):
        for b in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*(c.to_pylist() for c in b.columns)):
                text = text or ""
                form, begin, end = cut(doc_id, text, seed)
                sizes = (None, None) if form == "plain" else (begin, end - begin)
                for place, piece in enumerate(arranged(text, form, begin, end)):
                    rows.append((row, doc_id, len(text), form, *sizes, place, piece))
                    held += len(piece)
                    if held > HELD:
                        yield _columns(rows, _PIECES)
                        rows, held = [], 0
            yield _columns(rows, _PIECES)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(pieces, PIECES).repartition("row").sortWithinPartitions("row", "place")


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of outputs -> the same pieces without marks, by their place in the original text.

    Only the output and its form are read.  The new columns ``home`` (that place) and
    ``upto_sha256`` (digest of the output up to the piece) come last."""

    def restore(batches):
        row, part, digest = None, 0, None
        for b in batches:
            homes, texts, digests = [], [], []
            for at, form, place, piece in zip(*(b.column(c).to_pylist() for c in ("row", "form", "place", "piece"))):
                if at != row:
                    row, part, digest = at, 0, hashlib.sha256()
                digest.update(piece.encode())
                if form != "plain" and piece[:3] in HOME:
                    part, piece = HOME[piece[:3]], piece[3:]
                homes.append(part << 40 | place)
                texts.append(piece)
                digests.append(digest.hexdigest())
            new = [pa.array(texts, pa.string()), pa.array(homes, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *new], names=[*b.schema.names, "home", "upto_sha256"])

    # a document's pieces are in one partition already
    return pieces.mapInArrow(restore, f"{PIECES}, home long, upto_sha256 string").sortWithinPartitions("row", "home")


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each document's own columns, and its pieces' columns one by one."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for document, pieces in groupby(rows, key=lambda r: r[:DOCUMENT_COLUMNS]):
        yield document, (r[DOCUMENT_COLUMNS:] for r in pieces)


def infilling_texts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document with its whole output as ``text``, ready to be encoded."""

    def join(batches):
        for document, pieces in _streams(batches):
            yield _columns([(*document, "".join(piece for _, piece in pieces))], _TEXTS)

    return infilling_pieces(docs, seed).mapInArrow(join, f"{DOCUMENT}, text string").drop("row")


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, and the SHA-256 of its output and of the text restored from it."""

    def digest(batches):
        rows = []
        for document, pieces in _streams(batches):
            text, last = hashlib.sha256(), (-1, "")
            for place, piece, _, upto in pieces:
                text.update(piece.encode())
                last = max(last, (place, upto))
            rows.append((*document, last[1], text.hexdigest()))
            if len(rows) == 1000:
                yield _columns(rows, _DIGESTS)
                rows = []
        yield _columns(rows, _DIGESTS)

    pieces = restored_pieces(infilling_pieces(read_table(spark, folder, "documents")))
    return pieces.mapInArrow(digest, f"{DOCUMENT}, output_sha256 string, restored_sha256 string").drop("row")
