"""Detect benchmark contamination in a corpus using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits retains at
least ``m + 1 - q * (k + 1)`` of its q-grams, all on ``k + 1`` adjacent diagonals. Shared q-grams
are counted in a sliding window over overlapping bands of diagonals, and only start positions that
reach this threshold are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding
all epsilon-matches over a given length", 2006). The filter has no false negatives.

Benchmark items are indexed in full, and a passage may start at any offset. The index is shipped to
the executors and each corpus partition is scanned in place, so no text is shuffled. A benchmark
too large for one index is sharded, with one corpus scan per shard.

Texts are normalized to lowercase letters and digits with single spaces between words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, xxhash64

from askmill.llm.batches import (
    chunk_ranges,
    fold,
    lengths_to_offsets,
    ranges,
    slice_text_batches,
)
from askmill.llm.frames import select_id_and_text, exclude_doc_ids
from askmill.sources.scratch import materialize, temporary_table

# Target benchmark characters per index shard, at about 50 bytes each. Items are never split.
INDEX_CHARACTERS = 2_000_000

_HITS_AT_ONCE = 1 << 20
_STARTS_AT_ONCE = 2_048
_STARTS_PER_PROBE = 16
_LETTER_CLASSES = 32
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

# Separators between texts and between items. Normalization removes both, so they never match.
_TEXT_GAP, _ITEM_GAP = 0, 1


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for fuzzy matching against benchmark items.

    A match covers at least ``window`` characters of an item, starting at any offset, with an edit
    rate of at most ``error_rate``. The default window is about 13 short words. Items shorter than
    the window must match in full. Items shorter than ``min_length`` are skipped because they would
    match clean text by chance.
    """

    window: int = 60
    error_rate: float = 0.1
    min_length: int = 30
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.q <= self.min_length <= self.window
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                f"Need q <= min_length <= window and error_rate < 1 / q: {self}"
            )

    @property
    def longest(self) -> int:
        """Maximum passage length to align. Any longer match has a half with no higher edit rate."""
        return 2 * self.window - 1

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edits for a passage length, capped so that one q-gram stays intact."""
        max_edits = np.floor(length * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, length // self.q - 1)


def _qgram_hashes(code_points: np.ndarray, q: int, hash_bits: int) -> np.ndarray:
    hashes = np.zeros(max(len(code_points) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _GRAM_MULTIPLIER
    return hashes >> (32 - hash_bits)


def _range_union(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the ranges. ``stops`` must be sorted."""
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return ranges(starts, stops - starts)


class _QGramIndex:
    """Hash index over the q-grams of benchmark items. Collisions can only add candidates.

    Items are concatenated in ``letters``. A key encodes a diagonal bin and a position in
    ``letters`` as ``bin * len(letters) + position``, so keys sort by bin, then by position.
    """

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.rule = config
        self.item_ids = items["item_id"].combine_chunks()
        texts = items["text"].to_pylist()
        gap = chr(_ITEM_GAP) * _STARTS_PER_PROBE
        self.letters = np.frombuffer(
            gap.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(self.lengths + len(gap))
        self.begins = self.ends - self.lengths

        match_lengths = np.arange(config.longest + 1)
        self.budgets = config.edit_budget(match_lengths)
        self.needed = match_lengths + 1 - config.q * (self.budgets + 1)
        self.least_needed = int(
            self.needed[self.lengths.min(initial=config.window) :].min()
        )
        # Every match has a matching prefix of the shortest length with the same edit budget.
        self.sizes = (
            config.window
            + np.unique(self.budgets[config.window :], return_index=True)[1]
        )

        # A band is two adjacent diagonal bins, and a match spans at most one bin's width.
        self.slack = int(self.budgets[-1])
        self.bin_bits = self.slack.bit_length()
        self.width = (2 << self.bin_bits) + 2 * self.slack

        self.bits = max(len(self.letters).bit_length() + 2, 20)
        positions = ranges(self.begins, self.lengths - config.q + 1)
        hashes = _qgram_hashes(self.letters, config.q, self.bits)[positions]
        self.places = positions[np.argsort(hashes)].astype(np.uint32)
        self.starts = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self.bits)
        ).astype(np.int32)

        # Position bitmasks per probe and character class. Class collisions only add candidates.
        probe_starts = np.arange(0, len(self.letters), _STARTS_PER_PROBE)
        self.masks = np.zeros((len(probe_starts), _LETTER_CLASSES), np.uint64)
        for bit in range(64):
            char_classes = (
                self.letters.take(probe_starts + bit, mode="clip") % _LETTER_CLASSES
            )
            self.masks[np.arange(len(probe_starts)), char_classes] |= np.uint64(
                1 << bit
            )

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted keys of shared q-grams in chunks overlapping by the maximum match length."""
        hashes = _qgram_hashes(text, self.rule.q, self.bits).astype(np.intp)
        bucket_starts = self.starts.take(hashes)
        counts = self.starts[1:].take(hashes) - bucket_starts
        text_pos = np.flatnonzero(counts > 0)
        bucket_starts = bucket_starts[text_pos]
        counts = counts[text_pos]

        stride = len(self.letters)
        num_bins = ((len(text) + stride) >> self.bin_bits) + 1
        text_pos = (text_pos + stride).astype(
            np.uint32 if num_bins * stride < 1 << 32 else np.uint64
        )
        for start, stop in chunk_ranges(counts, _HITS_AT_ONCE):
            chunk = slice(start, stop + self.rule.longest + self.slack)
            item_pos = self.places.take(ranges(bucket_starts[chunk], counts[chunk]))
            diagonals = np.repeat(text_pos[chunk], counts[chunk]) - item_pos
            yield np.sort((diagonals >> self.bin_bits) * stride + item_pos).astype(
                np.int64
            )

    def _crowded(self, hits: np.ndarray) -> np.ndarray:
        """Keep hits near regions where a single bin reaches half the q-gram threshold.

        Every match contains such a region.
        """
        span = self.rule.longest - self.rule.q
        lookahead = (self.least_needed - 1) // 2
        last_hits = hits[lookahead:]
        seeds = last_hits[last_hits - hits[: len(last_hits)] <= span]
        stride = len(self.letters)
        seeds = np.sort(
            np.concatenate([seeds - stride, seeds, seeds + stride]), kind="stable"
        )
        return hits[
            _range_union(
                hits.searchsorted(seeds - span), hits.searchsorted(seeds + span + 1)
            )
        ]

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        """Return the keys of start positions where a band reaches the q-gram threshold.

        Each band is identified by its lower bin.
        """
        hits = np.sort(np.concatenate([hits - len(self.letters), hits]), kind="stable")
        positions = hits % len(self.letters)
        item_idx = self.ends.searchsorted(positions)
        item_starts = hits - positions + self.begins[item_idx]
        item_lengths = self.lengths[item_idx]
        padded = np.append(hits, 1 << 62)
        earliest = hits + 1
        for length in self.sizes:
            match_lengths = np.minimum(length, item_lengths)
            last_hits = padded.take(
                np.arange(len(hits)) + self.needed[match_lengths] - 1, mode="clip"
            )
            earliest = np.minimum(earliest, last_hits + self.rule.q - match_lengths)
        earliest = np.maximum(earliest, item_starts)
        latest = np.minimum(
            hits, item_starts + np.maximum(item_lengths - self.rule.window, 0)
        )
        is_valid = earliest <= latest
        return _range_union(earliest[is_valid], latest[is_valid] + 1)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's position in ``letters`` and the first text position it can align to."""
        bands, positions = np.divmod(keys, len(self.letters))
        return (
            positions,
            (bands << self.bin_bits) - len(self.letters) + positions - self.slack,
        )

    def _promising(self, text: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Prune groups of adjacent candidates using a probe substring common to all their matches.

        Each probe's minimum edit distance is computed with the bit-vector algorithm (Myers, 1999).
        ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
        ``d0`` marks zero diagonal deltas.
        """
        positions, band_starts = self._locate(keys)
        probe_offsets = -positions % _STARTS_PER_PROBE
        _, first_idx, counts = np.unique(
            keys + probe_offsets, return_index=True, return_counts=True
        )
        positions = positions[first_idx]
        band_starts = band_starts[first_idx] + probe_offsets[first_idx]
        probe_offsets = probe_offsets[first_idx]
        item_lengths = self.lengths[self.ends.searchsorted(positions)]
        probe_lengths = np.clip(
            np.minimum(item_lengths, self.rule.window) - probe_offsets, 1, 64
        ).astype(np.uint64)
        mask_offsets = (
            (positions + probe_offsets) // _STARTS_PER_PROBE * _LETTER_CLASSES
        )
        char_classes = (text % _LETTER_CLASSES).astype(np.uint8)

        last_bit = probe_lengths - 1
        edits = probe_lengths.copy()
        min_edits = probe_lengths.copy()
        vp = ~np.zeros_like(probe_lengths)
        vn = np.zeros_like(probe_lengths)
        for column in range(self.width + int(probe_lengths.max(initial=0))):
            eq = self.masks.take(
                mask_offsets + char_classes.take(band_starts + column, mode="clip")
            )
            d0 = (((eq & vp) + vp) ^ vp) | eq | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            edits += (hp >> last_bit & 1) - (hn >> last_bit & 1)
            np.minimum(min_edits, edits, out=min_edits)
            hp <<= 1
            vp, vn = hn << 1 | ~(d0 | hp), hp & d0
        return keys[
            np.repeat(min_edits <= self.budgets.take(item_lengths, mode="clip"), counts)
        ]

    def _align(self, text: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Verify candidate keys with banded alignment.

        Returns each match's position in ``letters``, minimum edit distance, and start and stop in
        ``text``. For 0, 1, 2, ... edits, the furthest-reaching path on each diagonal of the band is
        extended (Ukkonen, 1985), which checks all passage lengths at once.
        """
        positions, band_starts = self._locate(keys)
        item_idx = self.ends.searchsorted(positions)
        min_lengths = np.minimum(self.lengths[item_idx], self.rule.window)
        max_lengths = np.minimum(self.ends[item_idx] - positions, self.rule.longest)
        columns = np.arange(self.width)
        column_bits = self.width.bit_length()

        # Each cell packs its path's aligned length (high bits) and start column (low bits).
        length_step = 1 << column_bits
        rows = np.arange(len(keys))
        matches = []
        cells = np.tile(columns, (len(keys), 1))
        for edits in range(self.slack + 1):
            item_pos = (positions[rows, None] + (cells >> column_bits)).ravel()
            text_pos = (
                band_starts[rows, None] + columns + (cells >> column_bits)
            ).ravel()
            remaining = (max_lengths[rows, None] - (cells >> column_bits)).ravel()
            cells += (
                self._equal_run(text, item_pos, text_pos, remaining).reshape(
                    cells.shape
                )
                << column_bits
            )

            length, start_column = np.divmod(cells.max(axis=1), length_step)
            is_match = (length >= min_lengths[rows]) & (edits <= self.budgets[length])
            stop = band_starts[rows] + cells.argmax(axis=1) + length
            results = [
                positions[rows],
                np.full(len(rows), edits),
                band_starts[rows] + start_column,
                stop,
            ]
            matches.append(np.stack(results)[:, is_match])

            rows = rows[~is_match]
            prev_cells = cells[~is_match]
            cells = prev_cells + length_step * (
                prev_cells >> column_bits < max_lengths[rows, None]
            )
            cells[:, :-1] = np.maximum(cells[:, :-1], cells[:, 1:])
            cells[:, 1:] = np.maximum(cells[:, 1:], prev_cells[:, :-1])
        return np.hstack(matches)

    def _equal_run(
        self,
        text: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, capped at ``max_lengths``."""
        lengths = np.zeros(len(max_lengths), np.int64)
        active = np.flatnonzero(
            self.letters.take(item_pos) == text.take(text_pos, mode="clip")
        )
        length = 0
        while len(active := active[max_lengths[active] > length]):
            lengths[active] = length = length + 1
            next_chars = text.take(text_pos[active] + length, mode="clip")
            active = active[self.letters.take(item_pos[active] + length) == next_chars]
        return lengths

    def _leaks(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the alignments of all matches in ``text``, in batches."""
        for hits in self._hits(text):
            keys = self._promising(text, self._candidates(self._crowded(hits)))
            for offset in range(0, len(keys), _STARTS_AT_ONCE):
                yield self._align(text, keys[offset : offset + _STARTS_AT_ONCE])

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches of documents and yield the verified matches."""
        for batch in slice_text_batches(batches, 1 << 18):
            texts = fold(batch["text"])

            # Pad between texts by more than the maximum edit budget so no match spans two of them.
            gap = self.slack + 1
            shifts = np.arange(1, len(texts.offsets) + 1) * gap
            padded = np.insert(
                texts.points, np.repeat(texts.offsets - 1, gap), _TEXT_GAP
            )
            padded[texts.offsets - 1 + shifts] = _TEXT_GAP
            doc_starts = texts.offsets[:-1]
            doc_ends = texts.offsets[1:] - 1

            for positions, edits, start, stop in self._leaks(padded):
                item_idx = self.ends.searchsorted(positions)
                doc_idx = (doc_ends + shifts[:-1]).searchsorted(start, "right")
                start = np.maximum(start - shifts[doc_idx], doc_starts[doc_idx])
                stop = np.minimum(stop - shifts[doc_idx], doc_ends[doc_idx])
                matches = pa.table(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "item_id": self.item_ids.take(item_idx),
                        "number": (positions - self.begins[item_idx])
                        // self.rule.window,
                        "edits": edits,
                        "start": texts.origin(doc_idx, start),
                        "end": texts.origin(doc_idx, stop - 1) + 1,
                    }
                )
                yield from (
                    matches.group_by(["doc_id", "item_id", "number"], use_threads=False)
                    .aggregate([("edits", "min"), ("start", "min"), ("end", "max")])
                    .rename_columns(matches.column_names)
                    .to_batches()
                )


def _normalize_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def normalize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            items = fold(batch["text"])
            texts = list(map(items.string, items.offsets[:-1], items.offsets[1:] - 1))
            yield pa.record_batch({"item_id": batch["item_id"], "text": texts})

    return (
        benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
        .mapInArrow(normalize_batches, "item_id bigint, text string")
        .filter(F.length("text") >= config.min_length)
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_characters: int = INDEX_CHARACTERS,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair with a full or partial match.

    ``docs`` requires ``doc_id`` and ``text``, and ``benchmark`` requires ``item_id`` and ``text``;
    other columns are ignored. Each row summarizes the matches shorter than two windows (every
    longer match contains one) and has both IDs plus:

    * ``windows``: the number of the item's consecutive, non-overlapping windows in which a match
      starts.
    * ``edits``: the minimum edit distance of any match.
    * ``start`` (0-based) and ``end`` (exclusive): the character span covering the best match from
      each start position. It may extend slightly beyond the copied excerpt, since a match can use
      its edit budget on the surrounding text.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows produce one
    result, null IDs are preserved, and items with identical text are all reported.
    """
    docs = select_id_and_text(docs)
    schema = "doc_id bigint, item_id bigint, number bigint, edits bigint, start bigint, end bigint"
    matches = []
    with temporary_table(
        _normalize_benchmark_items(benchmark, config), "benchmark-items"
    ) as items:
        total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
        num_shards = max(math.ceil(total_chars / index_characters), 1)
        for shard_id in range(num_shards):
            shard = items.filter(
                pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
            )
            shard_matches = docs.mapInArrow(
                _QGramIndex(shard.toArrow(), config).search, schema
            )
            matches.append(materialize(shard_matches, "benchmark-matches"))
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id")
        .agg(
            count_distinct("number").alias("windows"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns.

    Rows that share a ``doc_id`` are kept or dropped together. Rows with a null ``doc_id`` are
    dropped.
    """
    return exclude_doc_ids(
        docs, materialize(find_contamination(docs, benchmark, config), "leaks")
    )
