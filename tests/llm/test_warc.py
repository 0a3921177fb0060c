"""Tests for WARC archives: lossless round trips, revisit records and file layout."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from askmill.llm import queries, queries_sql, warc
from askmill.llm.warc import read_record, read_warc, write_warc
from askmill.sources.tables import create_small_table
from tests.llm.corpora import (
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_query_matches_sql, session_settings, sorted_rows

LONG = generate_text(random.Random(1), 900_000, "cc")

# Synthetic pages. The URL of page 7 and the payload of page 8 attempt WARC header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/é b", ""),
    (-4, "http://b.example/", "<p>same</p>"),
    (5, "http://c.example/", LONG),
    (6, "http://c.example/", LONG),
    (7, "http://d.example/\r\nWARC-Type: revisit", "😀\0"),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
]


def pages(spark, rows):
    return with_conflicting_columns(create_small_table(spark, rows, SCHEMAS["pages"]))


@pytest.mark.parametrize(("least", "empty_original"), [(0, 2), (1, None)])
def test_all_payloads_round_trip(spark, tmp_path, least, empty_original):
    rows = [*PAGES, PAGES[3], (None, "http://e.example/", "<p>same</p>")]
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=least)
    records_df = read_warc(spark, str(tmp_path))
    assert sorted_rows(records_df.select("page_id", "refers_to")) == [
        *[(None, -4), (-4, None), (-4, -4), (1, -4), (2, None), (3, empty_original)],
        *[(5, None), (6, 5), (7, None), (8, None)],
    ]

    records = {record.record_id: record for record in records_df.collect()}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert len(records) == len(rows)
    for record in records.values():
        payload = payloads[record.page_id]
        assert (record.record_type == "revisit") == (record.payload is None)
        assert records[record.refers_to_record or record.record_id].payload == payload
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
    assert {"about:blank", "http://a.example/%C3%A9%20b"} < {
        r.url for r in records.values()
    }


def test_each_record_is_one_dictionary_compressed_frame(spark, tmp_path):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 300, "bb")
    rows = [
        (id, f"http://a.example/{id}", f"<p>{boilerplate}</p>{generate_text(rng, 9)}")
        for id in range(300)
    ]
    index = write_warc(
        pages(spark, rows), str(tmp_path), datetime(2020, 1, 2, tzinfo=UTC)
    )

    for page_id, filename, offset, length in index.collect()[::30]:
        content = (tmp_path / filename).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        frame = content[offset : offset + length]
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
        assert magic == 0x184D2A5D
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z" in record
        )
        assert length < len(zstandard.compress(record)) / 3
        parsed_record = read_record(pa.BufferReader(content), offset, length)
        assert parsed_record["payload"] == rows[page_id][2].encode()


def test_dictionary_compresses_shared_footer_of_long_pages(spark, tmp_path):
    footer = random.Random(3).randbytes(2_000).hex()
    rows = [
        (id, f"http://a.example/{id}", f"{id}{'<br>' * 5_000}{footer}")
        for id in range(100)
    ]
    index = write_warc(pages(spark, rows), str(tmp_path))
    assert (
        max(row.length for row in index.collect())
        < len(zstandard.compress(footer.encode())) / 2
    )


def test_sample_contains_complete_pages_within_byte_budget(spark):
    rows = [
        (id, None, f"{id:02d}" * (10_000 if id % 2 else 60_000)) for id in range(40)
    ]
    sample = warc._sample_pages(pages(spark, rows), records=40, budget=110_000)
    assert [page["size"] for page in sample] == [20_000] * 5
    assert all(page["payload"] == rows[page["page_id"]][2].encode() for page in sample)


def test_archives_are_byte_identical_regardless_of_row_order(spark, tmp_path):
    rows = [(id, f"http://a.example/{id}", "x" * (id % 7)) for id in range(200)]

    def build_archives(subdir, rows):
        date = datetime(2020, 1, 2, tzinfo=UTC)
        write_warc(
            pages(spark, rows).coalesce(1),
            str(tmp_path / subdir),
            date,
            min_revisit_bytes=2,
        )
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / subdir).glob("*.warc.zst")
        }

    assert (
        build_archives("forwards", rows)
        == build_archives("backwards", rows[::-1])
        != {}
    )


def test_duplicate_rows_are_expanded_across_partitions(spark):
    rows = [(None, None, None)] * 4_001 + [(1, "http://a.example/", "alone")]
    captures = warc._with_payloads(pages(spark, rows)).drop("payload")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        revisits = warc._build_revisits(captures, run_length=50)
        assert sorted_rows(revisits.select("copy")) == [
            (copy,) for copy in range(1, 4_001)
        ]
        partition_counts = revisits.groupBy(spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts.collect()) < 1_500


def test_archived_pages_query_matches_sql(
    spark, tmp_path, sample_dir, empty_corpus_dir
):
    data_dirs = [sample_dir, write_tables(tmp_path, {"pages": PAGES}), empty_corpus_dir]
    assert_query_matches_sql(
        spark, queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, data_dirs
    )
