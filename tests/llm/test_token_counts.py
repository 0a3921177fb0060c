"""Test the automaton's token counts against naive greedy longest-match tokenization."""

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers.models import WordPiece

from askmill.llm import queries
from askmill.llm.files import resolve_tokenizer_path
from askmill.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    token_totals,
)
from tests.llm.corpora import documents, read_rows
from tests.support import sorted_rows


def greedy_token_count(pieces, word):
    count = 0
    while word:
        prefix = "##" if count else ""
        length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in pieces),
            default=0,
        )
        if not length:
            return 0
        count, word = count + 1, word[length:]
    return count


@given(
    st.sets(st.from_regex("(##)?[ab]{1,4}", fullmatch=True), min_size=6, max_size=16),
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=10, max_size=20),
)
def test_automaton_matches_greedy_tokenization(pieces, words):
    counter = WordPieceCounter(pieces)
    assert [counter.count(word) for word in words] == [
        greedy_token_count(pieces, w) for w in words
    ]


def test_counts_and_totals_for_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n##a\n,\n#\n")
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    texts = [None, "", " \n", "abcdz", "abcz,\u00a0a", "##b", "a" * 1_000_000]
    counts_df = count_tokens(
        documents(spark, [*enumerate(texts), (3, "abcdz"), (None, "a")]), pieces
    )
    assert sorted_rows(
        counts_df.select("doc_id", "n_tokens", "n_words", "n_unknown")
    ) == [
        (None, 1, 1, 0),
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 4, 1, 0),
        (3, 4, 1, 0),
        (4, 3, 3, 1),
        (5, 3, 3, 1),
        (6, 1_000_000, 1, 0),
    ]
    totals_df = token_totals(counts_df.filter(col("doc_id") < 5), "label")
    assert totals_df.collect() == [("extra", 6, 11, 5, 1, pytest.approx(2.2))]


def test_query_matches_word_piece_tokenizer(spark, sample_dir, empty_corpus_dir):
    pieces = [
        "[UNK]",
        *read_word_pieces(resolve_tokenizer_path(queries.PIECE_VOCABULARY_FILE)),
    ]
    model = WordPiece(
        {p: token_id for token_id, p in enumerate(pieces)},
        max_input_chars_per_word=10**6,
    )

    def count_word_pieces(text):
        return sum(
            len(model.tokenize(w))
            for w in regex.sub(r"[\pP\pS]", r" \g<0> ", text).split()
        )

    expected = [
        (row["doc_id"], count_word_pieces(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    actual = queries.word_piece_counts(spark, sample_dir).select("doc_id", "n_tokens")
    assert sorted_rows(actual) == sorted(expected)
    assert queries.word_piece_counts(spark, empty_corpus_dir).isEmpty()
