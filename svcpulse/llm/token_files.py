"""Token-id files: every document compressed alone, with a shared zstandard dictionary.

Short documents compress badly alone and are slow to reach in a long stream.  Here a
dictionary is trained once on serialized id arrays of a bounded sample, each document
is a frame of its own, and blocks of frames keep the dictionary's hash and an index of
offsets, so one document can be read without its neighbours.

The files are two Parquet tables, so any store that Spark reaches will do:

* ``dictionary``  one row: hash, dictionary (empty if the sample was too small), bytes per id
* ``blocks``      dictionary hash, part, first token of the block in its part, document
                  ids, token counts, end offset of each frame, frames

Documents lie in ascending order of their id (null ids first) over parts, blocks and
rows.  A null text is an empty one: only the end id is stored.
"""

import hashlib
import os
import re
import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from svcpulse.llm.bpe import default_tokenizer
from svcpulse.llm.frames import with_offsets
from svcpulse.llm.textbytes import slices
from svcpulse.session import shared_dir
from svcpulse.sources.tables import read_table

END_ID = 1
# Documents that the dictionary is trained on, at most, and their largest serialized size:
# longer documents gain nothing from a dictionary.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Frames of a block, in bytes, and documents of one.
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 4096
# Memory for encoded pieces that a task keeps for reuse, and what one takes besides its bytes;
# beyond that it starts afresh.
KEPT_BYTES = 256 << 20
PIECE_BYTES = 200
# Runs of ASCII symbols between ASCII letters, digits and spaces are words of their own.
SYMBOL_RUN = re.compile(rb"(?<![^A-Za-z0-9\s])([!-&(-/:-@\[-`{-~]+)(?![^A-Za-z0-9\s])")


def split_pieces(text: bytes) -> list[bytes]:
    """Stretches of a text that the tokenizer treats independently, as few different ones as possible.

    Capitals are folded and symbols set apart, as the tokenizer does itself; texts that
    may hold special tokens or combining marks are only split at spaces."""
    if b"<|" in text or b"\xcc" in text or b"\xcd" in text:
        return text.split()
    return SYMBOL_RUN.sub(rb" \1 ", text.lower()).split()


class Encoder:
    """Ids of whole texts as little-endian 32-bit integers, from the ``tokenizers`` library.

    No token spans ASCII white space, so each distinct piece between spaces is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.kept: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        kept = self.kept
        pieces = [split_pieces(t) for t in texts]
        new = list({p for doc in pieces for p in doc if p not in kept})
        if self.size > KEPT_BYTES:
            kept.clear()
            self.size = 0
            new = list({p for doc in pieces for p in doc})
        for piece, found in zip(new, self.library.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            kept[piece] = ids = np.array(found.ids, "<u4").tobytes()
            self.size += len(piece) + len(ids) + PIECE_BYTES
        return [b"".join([kept[p] for p in doc]) for doc in pieces]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The library's tokenizer, once per Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _encoded(path: str, texts: pa.Array):
    """Ids of each text with the end id, a slice of texts at a time."""
    end = np.array([END_ID], "<u4").tobytes()
    for i, j in slices(texts):
        for ids in encoder(path).encode([t or b"" for t in texts.slice(i, j - i).cast(pa.binary()).to_pylist()]):
            yield ids + end


def train_dictionary(docs: DataFrame, tokenizer: str, id_bytes: int) -> bytes:
    """A zstandard dictionary from the ids of a sample of short documents; empty if there are too few."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    # texts count too, as many documents may have no id
    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")

    def run(batches):
        for b in batches:
            ids = [np.frombuffer(x, "<u4").astype(f"<u{id_bytes}").tobytes() for x in _encoded(tokenizer, b.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([x for x in ids if len(x) <= SAMPLE_BYTES], pa.binary())], names=["ids"])

    samples = sorted(bytes(r["ids"]) for r in some.mapInArrow(run, "ids binary").limit(SAMPLE_DOCUMENTS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


BLOCK = StructType([
    StructField("dictionary_hash", StringType()),
    StructField("part", IntegerType()),
    StructField("start", LongType()),
    StructField("tokens", LongType()),
    StructField("doc_ids", ArrayType(LongType())),
    StructField("n_tokens", ArrayType(LongType())),
    StructField("ends", ArrayType(LongType())),
    StructField("frames", BinaryType()),
])


def write(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text of ``docs`` and write the files to the new folder ``path``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    id_bytes = 2 if encoder(tokenizer).library.get_vocab_size() <= 1 << 16 else 4
    shared = train_dictionary(docs, tokenizer, id_bytes)
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, shared, id_bytes)], "dictionary_hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches):
        words = zstandard.ZstdCompressionDict(shared) if shared else None
        squeeze = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block():
            row = {
                "dictionary_hash": name, "part": part, "start": start, "tokens": sum(counts), "doc_ids": ids, "n_tokens": counts,
                "ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCK)

        for b in batches:
            for doc, tokens in zip(b.column(0).to_pylist(), _encoded(tokenizer, b.column(1))):
                frame = squeeze.compress(np.frombuffer(tokens, "<u4").astype(f"<u{id_bytes}").tobytes())
                ids.append(doc)
                counts.append(len(tokens) // 4)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES or len(ids) == BLOCK_DOCUMENTS:
                    yield block()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(pack, BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


ARROW_BLOCK = pa.schema([
    ("dictionary_hash", pa.string()), ("part", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def read(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit, little-endian).

    With ``doc_ids``, only the frames of these documents are decompressed."""
    known = {r["dictionary_hash"]: (bytes(r["dictionary"]), r["id_bytes"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    offsets = with_offsets(blocks, "part", "tokens", "before")
    chosen = None
    if doc_ids is not None:
        chosen = set(doc_ids)
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*(F.lit(i).cast("long") for i in doc_ids))))

    def unpack(batches):
        open_frames = {}
        for h, (words, _) in known.items():
            open_frames[h] = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        for b in batches:
            for k in range(b.num_rows):
                r = {n: b.column(n)[k].as_py() for n in b.schema.names}
                expand, id_bytes = open_frames[r["dictionary_hash"]], known[r["dictionary_hash"]][1]
                at, start, frames = 0, r["before"] + r["start"], memoryview(r["frames"])
                rows: list[tuple] = []
                for doc, n, end in zip(r["doc_ids"], r["n_tokens"], r["ends"]):
                    if chosen is None or doc in chosen:
                        ids = np.frombuffer(expand.decompress(frames[at:end]), f"<u{id_bytes}").astype("<u4").tobytes()
                        rows.append((doc, start, ids))
                    at, start = end, start + n
                    if len(rows) == 1024:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        doc, start, ids = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    # one row per part: as many as the writing job had tasks
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(unpack, "doc_id long, start long, ids binary")


def document_files(spark: SparkSession, folder: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents to token-id files and read them back: place, length and checksum of each."""
    path = path or f"{shared_dir(spark)}/svcpulse/token_files/{uuid.uuid4().hex}"
    write(read_table(spark, folder, "documents"), path, tokenizer or default_tokenizer())
    return read(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
