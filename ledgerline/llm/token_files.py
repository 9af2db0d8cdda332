"""Token ids of documents in binary files that give out single documents.

A file holds one zstandard frame per document, in ascending doc_id order, with the
ids as little-endian unsigned 32-bit integers.  One more frame lists the doc_ids.
The file ends with the seek table of the public zstandard seekable format: the
compressed and the plain size and an XXH64 checksum of every frame.  A reader
fetches the table, then decompresses only the frames it is asked for; any
zstandard tool can decompress the whole file.

Files go to shared storage: a mounted folder, or a store that Arrow can write to
(``hdfs://``, ``s3://``, ``gs://``).  Each task writes a file under a name of its
own and only finished files enter the manifest, so retried and speculative tasks
do no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.piece_encoder import piece_encoder
from ledgerline.session import materialize

#: Magic numbers of a skippable frame with a seek table, and of the table's end.
SEEK_FRAME, SEEK_END = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Stands for a null doc_id in a file.
NO_ID = -(1 << 63)

MANIFEST = "part int, file string, n_docs bigint, n_tokens bigint"


class FrameWriter:
    """Writes independent frames to a binary stream and closes them with a seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.table = stream, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = b"".join(self.table) + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEK_END)
        self.stream.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)


class FrameReader:
    """Reads single frames of a seekable stream and checks their checksums."""

    def __init__(self, stream):
        self.stream = stream
        stream.seek(0, 2)
        end = stream.tell()
        stream.seek(end - 9)
        n, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEK_END or not flags & HAS_CHECKSUMS:
            raise ValueError("not a file of frames with a seek table and checksums")
        stream.seek(end - 9 - 12 * n)
        self.table = np.frombuffer(stream.read(12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.table)

    def __getitem__(self, frame: int) -> bytes:
        packed, size, checksum = map(int, self.table[frame])
        self.stream.seek(int(self.starts[frame]))
        data = self.decompressor.decompress(self.stream.read(packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return data


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _write(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        encoder, end = piece_encoder(tokenizer_file), struct.pack("<I", end_id)
        name, ids, n_tokens = f"{uuid.uuid4().hex}.tokens.zst", [], 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
            frames = FrameWriter(stream)
            for batch in batches:
                for doc, tokens in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                    tokens += end
                    frames.add(tokens)
                    ids.append(NO_ID if doc is None else doc)
                    n_tokens += len(tokens) // 4
            frames.add(np.array(ids, "<i8").tobytes())
            frames.finish()
        row = {"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [len(ids)], "n_tokens": [n_tokens]}
        schema = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
        yield pa.RecordBatch.from_pydict(row, schema)

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every document, append ``end_id`` and write the ids; returns the manifest.

    The manifest has one row per file: ``file``, ``n_docs``, ``n_tokens`` and
    ``start``, the ids in all files before it.  Files follow each other in ascending
    doc_id order (nulls first; repeated rows next to each other).  A null or empty
    text is the end id alone.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    parts = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = materialize(parts.mapInArrow(_write(folder, tokenizer_file, end_id), MANIFEST))
    # One row per file, so a single task adds up the starts.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{file}") as stream:
                    frames = FrameReader(stream)
                    docs = np.frombuffer(frames[len(frames) - 1], "<i8").tolist()
                    for at in range(0, len(docs), 1000):
                        ids = [frames[i] for i in range(at, min(at + 1000, len(docs)))]
                        starts = start + np.cumsum([0, *(len(x) // 4 for x in ids)])
                        start = int(starts[-1])
                        known = [None if d == NO_ID else d for d in docs[at : at + 1000]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(known, pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    return read


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    files = manifest.select("file", "start").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    return files.mapInArrow(_read(folder), "doc_id bigint, start bigint, ids binary")


def read_document(folder: str, file: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, decompressing nothing but it; one array per repeated row."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{file}") as stream:
        frames = FrameReader(stream)
        docs = np.frombuffer(frames[len(frames) - 1], "<i8")
        return [np.frombuffer(frames[int(i)], "<u4") for i in np.flatnonzero(docs == doc_id)]
