"""Read and write bit-packed token id files that support random access during training.

Ids use the minimum bit width for the vocabulary. Documents are range-partitioned by ``doc_id``;
each task encodes its partition and streams it into one file, so reading the files in name order
yields the corpus in ``doc_id`` order. Rows sharing a ``doc_id`` can span partitions, so a skewed id
does not produce an oversized file. The file layout is as follows, with all numbers little-endian:

* the blocks, each ``block_tokens`` ids of ``bits`` bits, LSB first (the last may be partial);
* the byte offset of each block plus the final end offset, then each block's CRC-32;
* the document ids, their null flags, and the token offset of each document plus the final end
  offset (all of these tables are int64);
* a trailer: the block and document counts, ``block_tokens``, ``bits`` and the magic bytes.
"""

import math
import os
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from askmill.llm.batches import (
    chunk_ranges,
    lengths_to_offsets,
    ranges,
    split_words,
    to_python_strings,
    slice_text_batches,
)
from askmill.llm.files import (
    create_folder,
    resolve_folder_uri,
    open_file,
    publishing,
    read_manifest,
    write_manifest,
)
from askmill.llm.frames import select_id_and_text

BLOCK_TOKENS = 1 << 16
TEXT_BYTES_PER_FILE = 48 << 20

_MAGIC = b"TOKBITS1"
_TRAILER = "<QQII8s"

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_BATCH = 1_000
_WORDS_PER_LINE = 50
_SEPARATOR = "^"


def pack_token_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, vectorized over byte-aligned groups of eight ids."""
    groups = np.zeros((math.ceil(len(ids) / 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = (groups[:, lane] << shift).astype("<u8").view(np.uint8).reshape(-1, 8)
        for byte in range(math.ceil((shift + bits) / 8)):
            packed[:, byte_offset + byte] |= shifted[:, byte]
    return packed.tobytes()[: math.ceil(len(ids) * bits / 8)]


def unpack_token_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_token_ids`."""
    groups = np.empty((math.ceil(count / 8), 8), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (bits,))
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


class TokenFileReader:
    """Random-access reader for a token file. Fetches and verifies only the blocks a read needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        tables_end = file.size() - struct.calcsize(_TRAILER)
        trailer = file.read_at(struct.calcsize(_TRAILER), max(tables_end, 0))
        if tables_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        n_blocks, n_docs, self.block_tokens, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        bounds = lengths_to_offsets(
            [n_blocks + 1, n_blocks, n_docs, n_docs, n_docs + 1]
        )
        tables = np.frombuffer(
            file.read_at(8 * bounds[-1], tables_end - 8 * bounds[-1]), "<i8"
        )
        self._offsets, self._checksums, ids, is_null, self.starts = np.split(
            tables, bounds[1:-1]
        )
        self.doc_ids = pa.array(ids, mask=is_null > 0)

    def _block(self, index: int) -> np.ndarray:
        start, stop = self._offsets[index : index + 2]
        packed = self._file.read_at(stop - start, start)
        if zlib.crc32(packed) != self._checksums[index]:
            raise ValueError(f"Block {index} of a token file is damaged")
        count = min(self.block_tokens, self.starts[-1] - index * self.block_tokens)
        return unpack_token_ids(packed, self.bits, count)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start`` to ``stop`` (exclusive) in this file."""
        if not 0 <= start < stop <= self.starts[-1]:
            raise IndexError(
                f"No tokens {start} to {stop} in a file of {self.starts[-1]}"
            )
        first_block, offset = divmod(start, self.block_tokens)
        blocks = map(
            self._block, range(first_block, (stop - 1) // self.block_tokens + 1)
        )
        return np.concatenate(list(blocks))[offset : offset + stop - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at zero-based ``index`` in this file."""
        return self.tokens(self.starts[index], self.starts[index + 1])


def _write_file(
    stream: pa.NativeFile,
    encoded_batches: Iterable[tuple],
    bits: int,
    block_tokens: int,
) -> tuple[int, int]:
    """Write batches of ``(doc_ids, lengths, ids)`` and return the document and token counts."""
    doc_ids, lengths, block_sizes, checksums = [], [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_tokens):
            packed = pack_token_ids(ids[start : start + block_tokens], bits)
            stream.write(packed)
            block_sizes.append(len(packed))
            checksums.append(zlib.crc32(packed))

    buffer = np.empty(0, np.uint32)
    for batch_doc_ids, batch_lengths, ids in encoded_batches:
        doc_ids += batch_doc_ids
        lengths += batch_lengths.tolist()
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % block_tokens]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    id_tables = [doc_id or 0 for doc_id in doc_ids], [
        doc_id is None for doc_id in doc_ids
    ]
    for table in (
        lengths_to_offsets(block_sizes),
        checksums,
        *id_tables,
        lengths_to_offsets(lengths),
    ):
        stream.write(np.asarray(table, "<i8").tobytes())
    stream.write(
        struct.pack(
            _TRAILER, len(block_sizes), len(doc_ids), block_tokens, bits, _MAGIC
        )
    )
    return len(doc_ids), sum(lengths)


class _Encoder:
    """Encodes texts as ``(lengths, ids)``, tokenizing either full texts or their distinct words.

    Words and their ids are cached in flat arrays, which use a fifth of the memory of a dict.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core, so extra threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        _, self.separator = self.whole([_SEPARATOR])
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths, self.ids = self.whole([])

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], array("I")
        for text in texts:
            (encoding,) = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            lengths.append(len(encoding))
            ids.fromlist(encoding.ids)
        return np.array(lengths, np.int64), np.array(ids, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per line for speed, then split the result on the separator token."""
        lines = [
            f" {_SEPARATOR} ".join([*line, ""])
            for line in batched(words, _WORDS_PER_LINE)
        ]
        _, ids = self.whole(lines)
        word_ends = np.flatnonzero(np.isin(ids, self.separator))
        if len(self.separator) != 1 or len(word_ends) != len(words):
            return self.whole(words)
        return np.diff(word_ends, prepend=-1) - 1, np.delete(ids, word_ends)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self.known) > _MAX_CACHED_WORDS:
            self._forget()
        distinct_words = distinct_words.cast(self.known.type)
        matches = pc.index_in(self.known, value_set=distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(matches.is_valid())

        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self.known) + np.arange(len(new_words))
        encoded = [
            self._encode_words(batch)
            for batch in batched(to_python_strings(new_words), _WORDS_PER_BATCH)
        ]
        self.known = pa.concat_arrays([self.known, new_words])
        self.lengths = np.concatenate(
            [self.lengths, *(lengths for lengths, _ in encoded)]
        )
        self.ids = np.concatenate([self.ids, *(ids for _, ids in encoded)])
        return indices

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        indices = self._places(words.distinct)
        starts = lengths_to_offsets(self.lengths)[indices]
        lengths = self.lengths[indices]
        return (
            words.totals(lengths),
            self.ids[ranges(starts[words.codes], lengths[words.codes])],
        )


def _range_partition_by_file(docs: DataFrame, text_bytes_per_file: int) -> DataFrame:
    """Range-partition the documents into one sorted partition per output file.

    Spark samples the keys to compute range boundaries, so ties are broken by short keys rather than
    full texts. Duplicate rows may appear in any order and are distinguished by source partition id.
    """
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 64)).first()[0] or 1
    n_files = math.ceil(total_bytes / text_bytes_per_file)
    sort_keys = [
        "doc_id",
        left("text", lit(32)),
        octet_length("text"),
        xxhash64("text"),
    ]
    partitioned = docs.repartitionByRange(n_files, *sort_keys, spark_partition_id())
    return partitioned.sortWithinPartitions(*sort_keys)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each full ``text``, append ``eos_id`` and write the token ids in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file local to the application. Set ``by_word`` if
    the tokenizer discards whitespace and encodes each word independently: the ids are the same, and
    each distinct word is encoded only once per task. ``folder`` must be new or empty.

    A null or empty text produces only ``eos_id``. Every row is a document: rows sharing a
    ``doc_id`` are contiguous, sorted by text prefix, then length and hash, and null ids come first.
    An empty DataFrame produces no files. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    bits = max(max_id.bit_length(), 1)
    if eos_id < 0 or bits > 32:
        raise ValueError("Token ids must be unsigned 32-bit integers")
    uri = create_folder(docs.sparkSession, folder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = _Encoder(tokenizer_json)
        for batch in slice_text_batches(batches, 2 << 20):
            # Arrow's pool otherwise retains memory freed by this worker's earlier slices and tasks.
            pa.default_memory_pool().release_unused()
            texts = batch["text"]
            lengths, ids = (
                encoder.by_word(texts)
                if by_word
                else encoder.whole(to_python_strings(texts))
            )
            yield batch["doc_id"].to_pylist(), lengths + 1, np.insert(
                ids, lengths.cumsum(), eos_id
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():09d}.bin"
        with publishing(uri, name) as stream:
            encoded = encode_batches(chain([first_batch], batches))
            n_docs, n_tokens = _write_file(stream, encoded, bits, block_tokens)
        yield pa.record_batch(
            {"file": [name], "documents": [n_docs], "tokens": [n_tokens]}
        )

    partitioned = _range_partition_by_file(
        select_id_and_text(docs), text_bytes_per_file
    )
    manifest = partitioned.mapInArrow(
        write_partition, "file string, documents bigint, tokens bigint"
    )
    write_manifest(manifest, folder)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's name, ``documents``, ``tokens`` and starting offset in the corpus."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = zeroifnull(F.sum("tokens").over(preceding_files))
    return read_manifest(spark, folder).withColumn("start", start)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    uri = resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, entry["file"]) as source:
                reader = TokenFileReader(source)
                for doc_start, doc_stop in chunk_ranges(
                    np.diff(reader.starts), 16 * BLOCK_TOKENS
                ):
                    starts = reader.starts[doc_start : doc_stop + 1]
                    ids = np.split(
                        reader.tokens(starts[0], starts[-1]), starts[1:-1] - starts[0]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[doc_start:doc_stop],
                            "start": starts[:-1] + entry["start"],
                            "n_tokens": np.diff(starts),
                            "ids": [doc_tokens.tobytes() for doc_tokens in ids],
                        }
                    )

    files = list_token_files(spark, folder)
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
