"""Count and weight word co-occurrences in a batch of sentences.

``common`` is a broadcast table of ``word``, ``count`` and signature ``hashes``. A word's ID is its
row index in that table.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from askmill.models.kernels.sparse import list_array, pack_rows, unpack_rows

_WORDS_PER_BLOCK = 1 << 19
_PAIRS_PER_BLOCK = 1 << 12


def _encode_words(
    batch: pa.RecordBatch, common: Broadcast
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened ``terms`` and their word IDs, with -1 for words not in ``common``."""
    words = batch["terms"].flatten()
    return words, pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy()


def _places(
    sentences: pa.ListArray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left and right positions of words at most ``window`` apart in a sentence."""
    lengths = sentences.value_lengths().fill_null(0).to_numpy()
    sentence_ends = np.repeat(np.cumsum(lengths), lengths)
    for start in range(0, len(sentence_ends), _WORDS_PER_BLOCK):
        ends = sentence_ends[start : start + _WORDS_PER_BLOCK, None]
        right_pos = start + np.arange(len(ends))[:, None] + np.arange(1, window + 1)
        in_sentence = right_pos < ends
        yield start + np.nonzero(in_sentence)[0], right_pos[in_sentence]


def numbered_pairs(
    common: Broadcast,
    window: int,
    buckets: int,
    per_salt: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count pairs of common words as packed ``words``, ``contexts`` and ``together`` per ``bucket``.

    Frequent words are salted: a word's contexts are spread over one bucket for every ``per_salt``
    of its occurrences.
    """
    n_salts = common.value["count"].to_numpy() // per_salt + 1
    shape = (buckets, len(n_salts) + 1, len(n_salts) + 1)
    for batch in batches:
        _, word_ids = _encode_words(batch, common)
        for left_pos, right_pos in _places(batch["terms"], window):
            pairs = np.stack([word_ids[left_pos], word_ids[right_pos]])
            pairs = pairs[:, pairs.min(axis=0) >= 0]
            word, context = pairs.ravel(), pairs[::-1].ravel()
            bucket = (word + context % n_salts[word]) % buckets
            keys = np.ravel_multi_index((bucket, word, context), shape)
            keys, pair_counts = np.unique(keys, return_counts=True)
            bucket, word, context = np.unravel_index(keys, shape)
            bucket_ids, sizes = np.unique(bucket, return_counts=True)
            columns = {"words": word, "contexts": context, "together": pair_counts}
            packed = {
                name: pack_rows(sizes, values.astype(np.int32))
                for name, values in columns.items()
            }
            yield pa.record_batch({"bucket": bucket_ids, **packed})


def other_pairs(
    common: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(word, context)`` for each co-occurrence with at least one word not in ``common``."""
    for batch in batches:
        words, word_ids = _encode_words(batch, common)
        for left_pos, right_pos in _places(batch["terms"], window):
            has_rare = np.minimum(word_ids[left_pos], word_ids[right_pos]) < 0
            yield pa.record_batch(
                {
                    "word": words.take(left_pos[has_rare]),
                    "context": words.take(right_pos[has_rare]),
                }
            )


def signature_sums(
    common: Broadcast, window: int, tokens: int, dimensions: int, bucket: pa.Table
) -> pa.Table:
    """Sum the PPMI-weighted signatures of each word's contexts in a bucket as ``(word, sums)``."""
    vocabulary = common.value
    word_counts = vocabulary["count"].to_numpy()
    hashes = (
        vocabulary["hashes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(word_counts), -1)
    )
    word, context, partial_counts = (
        unpack_rows(bucket[name].combine_chunks(), np.int32)[1]
        for name in ("words", "contexts", "together")
    )
    keys = word.astype(np.int64) * len(word_counts) + context
    order = np.argsort(keys, kind="stable")
    pair_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    pair_counts = np.add.reduceat(partial_counts[order], pair_starts, dtype=np.int64)
    word = word[order[pair_starts]]
    context = context[order[pair_starts]]

    # A word paired with itself is its own context on both sides, each with half of the count.
    n_sides = 1 + (word == context)
    expected_counts = word_counts[word] / tokens * word_counts[context] * 2 * window
    weight = n_sides * np.log(pair_counts / n_sides / expected_counts)
    context = context[weight > 0]
    word = word[weight > 0]
    weight = weight[weight > 0]

    is_new_word = np.diff(word, prepend=-1) > 0
    output_row = np.cumsum(is_new_word) - 1
    sums = np.zeros((is_new_word.sum(), dimensions))
    for start in range(0, len(output_row), _PAIRS_PER_BLOCK):
        block = slice(start, start + _PAIRS_PER_BLOCK)
        hash_bytes = hashes[context[block]].astype("<i8").view(np.uint8)
        bits = np.unpackbits(hash_bytes, axis=1, count=dimensions, bitorder="little")
        signs = bits.T.astype(np.int8, order="C") * 2 - 1
        word_starts = np.flatnonzero(np.diff(output_row[block], prepend=-1))
        sums[output_row[block][word_starts]] += np.add.reduceat(
            signs * weight[block], word_starts, axis=1
        ).T
    return pa.table(
        {"word": vocabulary["word"].take(word[is_new_word]), "sums": list_array(sums)}
    )
