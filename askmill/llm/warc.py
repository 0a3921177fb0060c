"""Read and write web pages as WARC archives, compressed per record with a Zstandard dictionary.

A ``.warc.zst`` file begins with a skippable frame that holds the dictionary, and each record is a
separate frame, as in the IIPC's "Zstandard Compression for WARC Files". This allows random access
to records, while the shared dictionary recovers most of the compression lost to small frames.

Pages are deduplicated by payload: the one with the smallest ``page_id`` is stored as a response and
the others as revisits of it. Duplicates are dropped map-side before the shuffle, and revisits are
built from digests alone, so even a payload shared by a third of all pages causes no task skew.

Each task sorts its records, so all its attempts write the same bytes. The index committed by one
attempt therefore stays valid if a slower attempt overwrites the file.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha1,
    unhex,
    xxhash64,
)

from askmill.llm.files import (
    create_folder,
    resolve_folder_uri,
    open_file,
    publishing,
    read_manifest,
    write_manifest,
)
from askmill.llm.frames import arrow_schema
from askmill.operators.partitioning import ROWS_PER_SALT, salted_join
from askmill.sources.scratch import temporary_table
from askmill.sources.tables import create_small_table

DICTIONARY_BYTES = 112_640

# Limits on the dictionary's training sample: number of whole records and total payload bytes.
DICTIONARY_RECORDS = 1_000
DICTIONARY_SAMPLE_BYTES = 64 << 20

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint,"
    " refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)
_INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
_RECORD_SORT_COLUMNS = ("digest", "page_id", "url")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    digest = base64.b32encode(page["digest"]).decode()
    original = page.get("original")
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    ).encode() + (page["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, digest, page["page_id"], page["url"], page.get("copy")
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(
                date, digest, original["page_id"], original["url"], None
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(stream: BinaryIO) -> dict | None:
    """Parse the next record, or return None at EOF. A response's size and digest are recomputed."""
    if not stream.readline():
        return None
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    fields = dict(line.decode().split(": ", 1) for line in lines)
    http_header, _, payload = stream.read(int(fields["Content-Length"])).partition(
        b"\r\n\r\n"
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    actual_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if stream.read(4) != b"\r\n\r\n" or (is_response and actual_digest != digest):
        raise ValueError(f"The WARC record {fields['WARC-Record-ID']} is damaged")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _load_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the archive's dictionary, leaving the file at its first record."""
    file.seek(0)
    magic, size = struct.unpack("<II", file.read(8))
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not begin with a dictionary")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(file.read(size))
    )


def read_record(file: pa.NativeFile, offset: int, length: int) -> dict:
    """Read one record, given its offset and length in the index returned by :func:`write_warc`."""
    return _parse_record(
        io.BytesIO(_load_decompressor(file).decompress(file.read_at(length, offset)))
    )


def _with_payloads(pages: DataFrame) -> DataFrame:
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    return pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        unhex(sha1(payload)).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )


def _sample_pages(pages: DataFrame, records: int, budget: int) -> list[dict]:
    """Sample whole pages in hash order, applying the byte budget before collecting any payload."""
    page_hash = xxhash64("page_id", "url")
    candidates = pages.filter(pmod(page_hash, lit(max(pages.count(), 1))) < 2 * records)
    with temporary_table(_with_payloads(candidates), "dictionary-sample") as sample:
        selected = []
        for page in (
            sample.drop("payload").orderBy(page_hash, "digest").limit(records).collect()
        ):
            if page.size <= budget:
                selected.append(page.asDict())
                budget -= page.size
        digests = create_small_table(
            pages.sparkSession, [(p["digest"],) for p in selected], "digest binary"
        )
        matched = sample.join(broadcast(digests), "digest", "semi").dropDuplicates(
            ["digest"]
        )
        payloads = {bytes(page.digest): page.payload for page in matched.collect()}
    return [page | {"payload": payloads[bytes(page["digest"])]} for page in selected]


def _build_dictionary(sample: list[dict], date: str, level: int) -> bytes:
    # Pad with empty pages: training needs a few examples, however small the archive is.
    empty_page = {
        "url": None,
        "digest": hashlib.sha1().digest(),
        "size": 0,
        "payload": b"",
    }
    examples = sample + [
        empty_page | {"page_id": page_id} for page_id in range(len(sample), 32)
    ]
    formatted = [_format_record(page, date) for page in examples]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, formatted, k=512, d=8, level=level
    ).as_bytes()


def _build_revisits(captures: DataFrame, run_length: int = ROWS_PER_SALT) -> DataFrame:
    """Return all but the first capture of each payload, referencing the first as ``original``.

    Identical rows are run-length encoded for the join, in runs of at most ``run_length``, so that
    different tasks can expand them.
    """
    page_key = F.struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    duplicate_digests = (
        captures.groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    runs = (
        captures.groupBy(captures.columns)
        .agg(count("*").alias("rows"))
        .withColumn(
            "first", explode(sequence(lit(0), col("rows") - 1, lit(run_length)))
        )
    )
    joined = salted_join(
        runs,
        duplicate_digests,
        "digest",
        spread_by=F.struct(page_key, "first"),
        key_sizes=duplicate_digests,
        rows_per_salt=run_length,
    )
    copy_index = explode(
        sequence("first", least(col("first") + run_length, "rows") - 1)
    )
    return (
        joined.select(*captures.columns, "original", copy_index.alias("copy"))
        .filter((col("copy") > 0) | (page_key != col("original")))
        .sortWithinPartitions(*_RECORD_SORT_COLUMNS, "copy")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_records: int = DICTIONARY_RECORDS,
    level: int = 3,
    dictionary_sample_bytes: int = DICTIONARY_SAMPLE_BYTES,
) -> DataFrame:
    """Archive every row of ``(page_id, url, html)`` in ``folder``, which must be new or empty.

    Returns the index: each record's ``page_id``, ``file``, ``offset`` and ``length``. Payloads
    under ``min_revisit_bytes`` are never deduplicated. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    The dictionary is trained on up to ``dictionary_records`` whole pages, whose payloads total at
    most ``dictionary_sample_bytes``; training skips any page that would exceed that limit.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; characters
    that are invalid in a URI are percent-encoded. Duplicate rows get one record each. Rows with a
    null ``page_id`` sort last. Empty input produces no files. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = create_folder(pages.sparkSession, folder)
    sample = _sample_pages(pages, dictionary_records, dictionary_sample_bytes)
    dictionary = _build_dictionary(sample, date, level)
    index_schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        name = f"pages-{TaskContext.get().partitionId():09d}.warc.zst"
        with publishing(uri, name) as stream:
            stream.write(
                struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary))
                + dictionary
            )
            for batch in chain([first_batch], batches):
                entries = []
                for start in range(0, len(batch), 256):
                    for page in batch.slice(start, 256).to_pylist():
                        entry = {
                            "page_id": page["page_id"],
                            "file": name,
                            "offset": stream.tell(),
                        }
                        length = stream.write(
                            compressor.compress(_format_record(page, date))
                        )
                        entries.append(entry | {"length": length})
                yield pa.RecordBatch.from_pylist(entries, index_schema)

    captures = _with_payloads(pages)
    dedup_candidates = captures.filter(col("size") >= min_revisit_bytes)
    digest_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("page_id"), "url"
    )
    ranked = dedup_candidates.withColumn("place", row_number().over(digest_window))
    responses = ranked.filter(col("place") == 1).drop("place")
    if min_revisit_bytes > 0:
        small_captures = captures.filter(col("size") < min_revisit_bytes)
        responses = responses.union(
            small_captures.sortWithinPartitions(*_RECORD_SORT_COLUMNS)
        )
    with temporary_table(
        dedup_candidates.drop("payload"), "payload-digests"
    ) as digests:
        records = responses.unionByName(
            _build_revisits(digests), allowMissingColumns=True
        )
        write_manifest(records.mapInArrow(write_partition, _INDEX_SCHEMA), folder)
    return read_manifest(pages.sparkSession, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives written by :func:`write_warc`, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit has
    a null ``payload`` and references its response in ``refers_to`` and ``refers_to_record``.
    """
    uri = resolve_folder_uri(spark, folder)
    record_schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_file(uri, name) as file:
                reader = _load_decompressor(file).stream_reader(
                    file, read_across_frames=True
                )
                stream = io.BufferedReader(reader)
                records, flush_offset = [], _BATCH_BYTES
                while record := _parse_record(stream):
                    records.append(record)
                    if reader.tell() >= flush_offset:
                        yield pa.RecordBatch.from_pylist(records, record_schema)
                        records, flush_offset = [], reader.tell() + _BATCH_BYTES
                yield pa.RecordBatch.from_pylist(records, record_schema)

    files = read_manifest(spark, folder).select("file").distinct()
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
