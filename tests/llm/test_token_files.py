"""Tests that token files round-trip the tokenizer's exact output for each full text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from askmill.llm import queries
from askmill.llm.files import publishing, resolve_tokenizer_path
from askmill.llm.token_files import (
    TokenFileReader,
    list_token_files,
    pack_token_ids,
    read_token_files,
    unpack_token_ids,
    write_token_files,
)
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support import sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encode_rows(tokenizer_name, rows, end_id):
    """Yield the expected ``(doc_id, start, n_tokens, ids)`` for rows given in file order."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    start = 0
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, end_id], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_token_ids_are_bit_packed_contiguously(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(
            2**bits, size=count, dtype=np.uint32
        )
        packed = sum(
            int(token_id) << index * bits for index, token_id in enumerate(ids)
        )
        assert pack_token_ids(ids, bits) == packed.to_bytes(
            -(-count * bits // 8), "little"
        )
        np.testing.assert_array_equal(
            unpack_token_ids(pack_token_ids(ids, bits), bits, count), ids
        )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "bits"),
    [(WORD_BPE, True, 2, 16), (BYTE_BPE, False, 2**16, 17)],
)
def test_edge_case_rows_round_trip_across_files(
    spark, tmp_path, name, by_word, end_id, bits
):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\0^'sΣİe\u0301😀7.",
        "<|endoftext|>",
        "Word",
        "語",
    ]
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, " \n"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
    ]
    rows += [(id, "".join(rng.choices(fragments, k=40))) for id in range(3, 300)]
    rows += [
        (300, generate_text(rng, 50_000)),
        *((id, generate_text(rng, 50)) for id in range(2**40, 2**40 + 99)),
    ]

    docs = documents(spark, rng.sample(rows, len(rows)))
    output_dir = str(tmp_path / "a 100% folder")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(name), end_id, by_word, 100_000, 1_001
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [tuple(row) for row in actual] == list(encode_rows(name, rows, end_id))

    readers = [
        TokenFileReader(pa.OSFile(str(path))) for path in tmp_path.glob("*/tokens-*")
    ]
    assert len(readers) > 2 and {reader.bits for reader in readers} == {bits}


def test_reader_supports_random_access_and_detects_corruption(spark, tmp_path):
    rows = [(id, generate_text(random.Random(id), 30)) for id in range(20)]
    docs = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    write_token_files(docs, str(tmp_path), tokenizer_path, 2, block_tokens=50)
    expected = [np.frombuffer(ids, "<u4") for *_, ids in encode_rows(WORD_BPE, rows, 2)]

    # Corrupt the first block. Reads of other blocks never access it, so they still succeed.
    content = next(tmp_path.glob("tokens-*")).read_bytes()
    reader = TokenFileReader(pa.BufferReader(bytes([content[0] ^ 1]) + content[1:]))
    np.testing.assert_array_equal(reader.document(19), expected[19])
    np.testing.assert_array_equal(
        reader.tokens(99, 251), np.concatenate(expected)[99:251]
    )
    with pytest.raises(ValueError, match="Block 0"):
        reader.document(0)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError, match="not empty"):
        write_token_files(docs, str(tmp_path), tokenizer_path, 2)


def test_publishing_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="made-up"), publishing(
        tmp_path.as_uri(), "file"
    ) as stream:
        stream.write(b"half")
        raise OSError("made-up failure")
    assert not (tmp_path / "file").exists()
    for _ in range(2):
        with publishing(tmp_path.as_uri(), "file") as stream:
            stream.write(b"whole")
        assert (tmp_path / "file").read_bytes() == b"whole"


def test_packed_token_ids_query_matches_tokenizer(spark, sample_dir, empty_corpus_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in encode_rows(WORD_BPE, rows, 2)
    ]
    assert sorted_rows(queries.packed_token_ids(spark, sample_dir)) == expected
    assert queries.packed_token_ids(spark, empty_corpus_dir).isEmpty()


@pytest.mark.parametrize("doc_id", [None, 7])
@pytest.mark.parametrize("text", ["the same row", "text {:04d}"])
def test_skewed_doc_id_is_split_across_files(spark, tmp_path, doc_id, text):
    rows = [(doc_id, text.format(index)) for index in range(900)]
    docs = documents(spark, rows[::-1]).repartition(9)
    write_token_files(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE),
        2,
        text_bytes_per_file=20_000,
    )

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [tuple(row) for row in actual] == list(encode_rows(WORD_BPE, rows, 2))
    assert (
        max(file.documents for file in list_token_files(spark, str(tmp_path)).collect())
        <= 400
    )
