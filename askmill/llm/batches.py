"""Executor-side helpers for chunking, tokenizing, normalizing and hashing Arrow text batches."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Target bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges whose sizes sum to about ``chunk_size`` each."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // chunk_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return ((start, stop) for start, stop in pairwise(boundaries) if stop > start)


def text_chunk_ranges(
    texts: pa.Array, chunk_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"], chunk_bytes):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_arrow_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty list of NumPy arrays to an Arrow list array."""
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def from_arrow_lists(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a non-empty Arrow array of numeric lists to one NumPy array per row."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return np.split(pc.list_flatten(lists).to_numpy(), offsets[1:-1])


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_numpy(zero_copy_only=False).tolist()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


class NormalizedTexts(NamedTuple):
    """A batch of normalized texts stored as a flat array of code points.

    The array holds a leading space, then lowercase words each followed by a space. Text ``i`` is
    ``points[offsets[i]:offsets[i + 1]]``. Position ``p`` maps to character offset
    ``places[p] - first_places[i]`` in the original text.
    """

    points: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    first_places: np.ndarray

    def string(self, start: int = 0, stop: int | None = None) -> str:
        """Decode ``points[start:stop]`` to a string."""
        return self.points[start:stop].tobytes().decode("utf-32-le")

    def origin(
        self, text_index: np.ndarray | int, position: np.ndarray | int
    ) -> np.ndarray:
        """Map a position in ``points`` to its character offset in the original text."""
        return self.places[position] - self.first_places[text_index]


def fold(texts: pa.Array, categories: str = "LMN") -> NormalizedTexts:
    """Normalize texts to lowercase words, i.e. runs of characters in the given Unicode categories.

    Removes differences in case, punctuation and spacing, and keeps a map to the original offsets.
    """
    strings = to_python_strings(texts)
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points >= 128])).tolist(),
    ]
    word_chars = [
        code for code in alphabet if unicodedata.category(chr(code))[0] in categories
    ]
    lookup_table = np.full(alphabet[-1] + 1, SPACE, "<u4")
    lookup_table[word_chars] = [ord(chr(code).lower()[0]) for code in word_chars]
    code_points = lookup_table.take(code_points)

    in_word = code_points != SPACE
    positions = np.flatnonzero(np.concatenate([[True], in_word[1:] | in_word[:-1]]))
    text_starts = lengths_to_offsets([len(text) + 1 for text in strings]) + 1
    return NormalizedTexts(
        code_points.take(positions),
        np.searchsorted(positions, text_starts),
        positions,
        text_starts,
    )
