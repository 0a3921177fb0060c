"""Readers and writers for raw question and tag CSV files.

Files are UTF-8 with a header line. A field containing a comma, quote or line feed is enclosed in
quotes, with inner quotes doubled; a backslash is a literal character. The readers auto-detect LF
or CRLF unless ``line_end`` is given, in which case other line endings are literal characters too.

Columns are resolved from each file's header, regardless of order and case. Unknown columns are
ignored. A missing column other than ``OwnerUserId`` raises an error that names the file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from askmill.functions.parsing import parse_integer, parse_utc_time
from askmill.operators.running import add_preceding_totals
from askmill.sources import folders
from askmill.sources.csv_records import (
    read_multi_line_records,
    read_single_line_records,
)

# Expected headers of the question and tag files.
QUESTION_HEADER = (
    "Id",
    "OwnerUserId",
    "CreationDate",
    "ClosedDate",
    "Score",
    "Title",
    "Body",
)
TAG_HEADER = ("Id", "Tag")

# Line separator used by write_record_files.
RECORD_END = "\n"

# Spark pads part file numbers to five digits, so names stop sorting in order beyond this limit.
MAX_ORDERED_FILES = 100_000

# Inner quotes are doubled. Without the last option, NUL would act as an escape character too.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def _text_schema(header: Sequence[str]) -> str:
    """Build an all-string schema, so that one malformed value cannot invalidate its record."""
    return ", ".join(f"`{name.lower()}` string" for name in header)


def split_record(record: Column, header: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings. Empty and missing fields are null.

    The noncharacter U+FFFF is replaced with U+FFFD because ``from_csv`` treats it as a line ending.
    """
    sanitized = replace(record, lit("\uffff"), lit("\ufffd"))
    return from_csv(sanitized, _text_schema(header), QUOTING)


def read_questions(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    parse_score: bool = True,
) -> DataFrame:
    """Read question files into typed rows, one per record.

    Empty, missing and malformed fields are null. With ``parse_score=False`` the score remains a
    string, so that cleaning can distinguish a missing score from a malformed one.
    """
    folders.require_path(spark, path, "the question files")
    raw_df = read_multi_line_records(
        spark, path, QUESTION_HEADER, ["OwnerUserId"], line_end
    )
    return raw_df.withColumns(
        {
            "id": parse_integer(col("id")),
            "owneruserid": parse_integer(col("owneruserid")),
            "creationdate": parse_utc_time(col("creationdate"), fractions=True),
            "score": (
                parse_integer(col("score"), "int") if parse_score else col("score")
            ),
        }
    )


def read_tags(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Read tag files into ``(id, tag_pos, tag)``, dropping records without a valid id.

    The files have no position field, but a question's first tag is its class label. ``tag_pos``
    therefore numbers each question's records by file name and line, regardless of input splits.
    """
    folders.require_path(spark, path, "the tag files")
    lines = read_single_line_records(spark, path, TAG_HEADER, line_end)
    lines = lines.withColumn("id", parse_integer(col("id"))).filter(
        col("id").isNotNull()
    )
    numbered = add_preceding_totals(
        lines,
        {"earlier": lit(1)},
        key=["id"],
        block=["file", "split_start"],
        order=["line"],
    )
    return numbered.select(
        "id", (col("earlier") + 1).cast("int").alias("tag_pos"), "tag"
    )


def write_record_files(records: DataFrame, header: Sequence[str], path: str) -> None:
    """Write unparsed ``(file_name, record_no, record)`` rows to a new folder of CSV files.

    One file with a header is written per partition rather than per source file, so that no single
    task has to write or later read a very large source file. Each file is sorted by file name and
    record number; range-partition on those columns to preserve the order across files too.
    """
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) == 0
    line = concat(
        when(is_first_row, ",".join(header) + RECORD_END).otherwise(""), "record"
    )
    lines = records.sortWithinPartitions("file_name", "record_no").select(line)
    lines.write.options(lineSep=RECORD_END, maxRecordsPerFile=0).text(path)
