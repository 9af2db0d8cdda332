"""Encoding and decoding with a word-based BPE tokenizer through a table of distinct words.

Such a tokenizer treats every word between white space on its own, so a corpus
needs each distinct word encoded only once:

1. Documents are packed in blocks: the block's distinct words, and per document the
   numbers of its words in order.  Each task keeps the numbers in a file of its own in
   the shared folder, which the task that finishes the block reads again.
2. A hash deals the words to buckets.  Each bucket gathers its words from all blocks,
   encodes every distinct one once and sends the ids back to the blocks.
3. Each block puts the ids together by word number, and decodes them by looking up
   the piece of every id, a few documents at a time.

Neither texts nor numbers are shuffled: a word crosses the network once per block,
however often the block repeats it, and words and ids travel compressed.
"""

from __future__ import annotations

import os
import pickle
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.token_files import open_store
from ledgerline.session import materialize, scratch_path

#: Words after which a block is closed.
BLOCK_WORDS = 3_000_000

#: str.split() also cuts at these four separators, which tokenizers take for signs.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[^\\S\x1c-\x1f]+")

#: Bytes of texts that are split into words at a time.
SPLIT_BYTES = 2_000_000

#: Words after which a task hands on the documents it has put together.
OUTPUT_WORDS = 200_000

BLOCKS = "block bigint, file string, at bigint, length bigint, words array<binary>"


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit numbers; most are small, so equal bytes of all numbers are put together."""
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes())


def _spread(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a file; a Python process keeps it, as each one that it loads and uses takes memory for good."""
    return _tokenizer(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str, changed: int) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str | None) -> list[str]:
    """The stretches of a text between white space."""
    if text and _SEPARATORS.search(text):
        return [w for w in _WHITE_SPACE.split(text) if w]
    return (text or "").split()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each text has."""
    texts = texts.fill_null("")
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        lists = pa.array(map(split_words, texts.to_pylist()), pa.list_(pa.string()))
    else:
        lists = pc.utf8_split_whitespace(texts)
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end splits off an empty word
    return words.filter(filled), np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))


def _by_bucket(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, list[bytes | None]]:
    """The bucket of each word, and the compressed words of every bucket."""
    dealt = np.fromiter((zlib.crc32(w.as_buffer()) % n_buckets for w in words), np.uint32, len(words))
    bounds = np.concatenate([[0], np.cumsum(np.bincount(dealt, minlength=n_buckets))])
    sorted_words = words.take(pa.array(np.argsort(dealt, kind="stable")))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), sorted_words)
    joined = pc.binary_join(lists, "\n")  # words hold no line break
    return dealt, [zstandard.compress(w.as_buffer()) if len(w.as_buffer()) else None for w in joined]


def _pack(folder: str, block_words: int, n_buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name = uuid.uuid4().hex  # a task that runs again writes a new file
        with store.open_output_stream(f"{path}/{name}", compression=None) as stream:
            yield from blocks(batches, stream, name)

    def blocks(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile, file: str) -> Iterator[pa.RecordBatch]:
        part, n_blocks = TaskContext.get().partitionId(), 0
        docs, sizes, coded = [], [], []

        def block() -> pa.RecordBatch:
            # Arrow numbers the distinct words of the whole block.
            words = pa.chunked_array(coded).unify_dictionaries()
            places = np.concatenate([c.indices.to_numpy() for c in words.chunks])
            dealt, packed = _by_bucket(words.chunk(0).dictionary, n_buckets)
            kept = pickle.dumps((docs, np.concatenate(sizes), _squeeze(places), _squeeze(dealt)))
            row = [[(part << 32) + n_blocks], [file], [stream.tell()], [len(kept)], [packed]]
            stream.write(kept)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            names = ["block", "file", "at", "length", "words"]
            return pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            # A word takes 2 bytes with the space after it, so blocks end near their size.
            ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            first = 0
            while first < batch.num_rows:
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + min(SPLIT_BYTES, 2 * block_words), "right")))
                words, n_words = words_of(batch.column(1)[first:last])
                docs += batch.column(0)[first:last].to_pylist()
                sizes.append(n_words)
                coded.append(words.dictionary_encode())
                if sum(map(len, coded)) >= block_words:
                    yield block()
                    n_blocks += 1
                    docs, sizes, coded = [], [], []
                    pa.default_memory_pool().release_unused()  # else a worker keeps it while others need it
                first = last
        if docs:
            yield block()
        del coded
        pa.default_memory_pool().release_unused()

    return pack


def _encode_words(tokenizer_file: str):
    """Per block and bucket, the number of ids of each word and the ids themselves."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        known: dict[bytes, array] = {}  # the distinct words of this task's buckets
        for batch in batches:
            sizes, ids = [], []
            for packed in batch.column("words"):
                words = zstandard.decompress(packed.as_py()).split(b"\n")
                new = [w for w in words if w not in known]
                found = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update(zip(new, (array("I", x.ids) for x in found), strict=True))
                own = [known[w] for w in words]
                sizes.append(_squeeze(np.fromiter(map(len, own), np.uint32, len(own))))
                ids.append(_squeeze(np.frombuffer(b"".join(own), np.uint32)))
            columns = [batch.column("block"), batch.column("bucket"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "sizes", "ids"])

    return encode


def _put_together(folder: str, pieces: list[str], summary: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None):
    """Rows come by block: first the ids of its words, bucket by bucket, then the block itself."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.string())
        store, path = open_store(folder)
        sizes, ids = [], []
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                if row["file"].is_valid:
                    with store.open_input_file(f"{path}/{row['file'].as_py()}") as stream:
                        kept = stream.read_at(row["length"].as_py(), row["at"].as_py())
                    found = _decoded(*pickle.loads(kept), sizes, ids, table)
                    yield from map(summary, found) if summary else found
                    sizes, ids = [], []
                else:
                    sizes.append(_spread(row["sizes"].as_py()))
                    ids.append(_spread(row["ids"].as_py()))

    return documents


def _decoded(
    docs: list, n_words: np.ndarray, places: bytes, dealt: bytes, sizes: list[np.ndarray], ids: list[np.ndarray], table: pa.Array
) -> Iterator[pa.RecordBatch]:
    """The documents of a block; ``sizes`` and ``ids`` hold the ids of its words by bucket."""
    order = np.argsort(_spread(dealt), kind="stable")
    n, start = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    if sizes:
        n[order] = np.concatenate(sizes)
        start[order] = np.cumsum(n[order]) - n[order]
        known = np.concatenate(ids)
    else:
        known = np.zeros(0, np.uint32)
    numbers, keys = _spread(places), pa.array(docs, pa.int64())
    ends = np.concatenate([[0], np.cumsum(n_words)])
    first = 0
    while first < len(docs):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + OUTPUT_WORDS)) - 1)
        at = numbers[ends[first] : ends[last]]
        tokens = np.concatenate([[0], np.cumsum(n[at])])
        found = known[np.repeat(start[at] - tokens[:-1], n[at]) + np.arange(tokens[-1])].astype(np.int32)
        bounds = pa.array(tokens[ends[first : last + 1] - ends[first]], pa.int32())
        # The join of ids with their pieces: a lookup by position in the vocabulary.
        written = pc.binary_join(pa.ListArray.from_arrays(bounds, table.take(pa.array(found))), " ")
        columns = [keys[first:last], pa.ListArray.from_arrays(bounds, pa.array(found)), written]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
        first = last


def encode_and_decode(
    docs: DataFrame,
    tokenizer_file: str,
    block_words: int = BLOCK_WORDS,
    summary: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str = "doc_id bigint, ids array<int>, decoded string",
) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    A caller that needs less than these gives a ``summary`` of such rows and its ``schema``;
    it is taken where the rows are made, so ids and texts needn't become Spark rows first.

    Null, empty and blank texts have no ids and decode to an empty text.  Repeated
    rows give repeated results and a null doc_id stays null; other columns are
    ignored.  The tokenizer must have no decoder of its own, so that its decoded
    text is its pieces joined by spaces.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder; only pieces joined by spaces are supported")
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(docs.sparkSession, "word-places")
    blocks = materialize(docs.mapInArrow(_pack(folder, block_words, n_buckets), BLOCKS))
    words = (
        blocks.select("block", F.posexplode("words").alias("bucket", "words"))
        .where("words IS NOT NULL")
        .repartition(n_buckets, "bucket")
        .mapInArrow(_encode_words(tokenizer_file), "block bigint, bucket int, sizes binary, ids binary")
    )
    return (
        words.unionByName(blocks.drop("words").withColumn("bucket", F.lit(n_buckets)), allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(_put_together(folder, pieces, summary), schema)
    )
