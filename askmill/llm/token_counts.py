"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

The vocabulary is stored as a trie. When a node has no transition for a character, its *failure
link* points to the node for the suffix left after removing the longest matching pieces, and its
*pop count* is the number of pieces removed (Song et al., "Fast WordPiece Tokenization", 2021).
There is no backtracking, so the cost is linear in the word length.

Words are split on whitespace, and each punctuation mark or symbol is a separate word. A word that
the vocabulary cannot tokenize counts as one unknown token.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from sentencepiece import SentencePieceProcessor

from askmill.llm.batches import split_words, to_python_strings
from askmill.llm.frames import map_text_batches

# A piece with this prefix continues a word; any other piece begins one.
CONTINUATION_PREFIX = "##"

_WORD_PATTERN = r"[\p{P}\p{S}]|[^\s\p{P}\p{S}]+"
_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1
_COUNT_COLUMNS = ("n_tokens", "n_words", "n_unknown")


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or SentencePiece model."""
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    # SentencePiece marks word starts instead, and any single character may follow the marker.
    starts = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    ]
    continuations = [CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"]
    return sorted(
        {
            *continuations,
            *(p for p in starts if p and not p.startswith(CONTINUATION_PREFIX)),
        }
    )


class WordPieceCounter:
    """Counts tokens using a longest-match automaton built from a WordPiece vocabulary."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.links = [_DEAD_END] * len(self.children)
        self.pops = [0] * len(self.children)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _INSIDE_WORD, 1
                    continue
                fallback = self.links[parent]
                n_pops = self.pops[parent]
                while (
                    fallback != _DEAD_END and character not in self.children[fallback]
                ):
                    fallback, n_pops = (
                        self.links[fallback],
                        n_pops + self.pops[fallback],
                    )
                if fallback != _DEAD_END:
                    self.links[node], self.pops[node] = (
                        self.children[fallback][character],
                        n_pops,
                    )

    def _insert(self, piece: str) -> int:
        node = _INSIDE_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def count(self, word: str) -> int:
        """Return the greedy longest-match piece count, or 0 if ``word`` cannot be tokenized."""
        children = self.children
        links = self.links
        pops = self.pops
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE_WORD, _DEAD_END):
            node, n_pieces = links[node], n_pieces + pops[node]
        return n_pieces if node == _INSIDE_WORD else 0

    def count_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :func:`count_tokens` for a batch of texts."""
        chunks = split_words(texts)
        find_words = regex.compile(_WORD_PATTERN).findall

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            n_pieces = [
                *map(self.count, [chunk] if chunk.isalnum() else find_words(chunk))
            ]
            return sum(n_pieces) + n_pieces.count(0), len(n_pieces), n_pieces.count(0)

        counts = np.fromiter(
            map(count_chunk, to_python_strings(chunks.distinct)),
            (np.int64, len(_COUNT_COLUMNS)),
        )
        return dict(zip(_COUNT_COLUMNS, map(chunks.totals, counts.T), strict=True))


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown`` (words that count as one unknown token).

    Each full ``text`` is counted as is, without case folding; null and blank texts count as 0.
    All rows are preserved, with no shuffle. Output columns overwrite input columns of the same
    name.
    """
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return map_text_batches(
        docs, WordPieceCounter(pieces).count_texts, schema, slice_bytes=8 << 20
    )


def token_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the counts from :func:`count_tokens` by ``keys`` and add ``tokens_per_word``."""
    totals = counts.groupBy(*keys).agg(
        F.count("*").alias("documents"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    return totals.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))
