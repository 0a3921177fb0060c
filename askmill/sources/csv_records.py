"""Parallel CSV parsing, with one task per input split.

Spark's CSV reader cannot split files with multi-line fields and assumes all files share one column
layout. This module reads files as plain lines in arbitrary splits. A line break ends a record if
and only if an even number of quotes precedes it, so a running quote count over chunks of lines
locates the record boundaries in each chunk. Columns are resolved from each file's own header.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from askmill.operators.partitioning import salted_join
from askmill.operators.running import add_preceding_totals
from askmill.sources.scratch import materialize

LINES_PER_CHUNK = 256

# Possessive quantifiers avoid backtracking and stack overflows on arbitrarily long fields.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_RECORD_PATTERN = r'(?!\z)((?:[^"{end}]++|"[^"]*+"?)*+){end}?'
_OPEN_RECORD_END_PATTERN = r'\A[^"]*+"(?:[^"{end}]++|"[^"]*+")*+{end}'

_CHUNK_KEY_COLUMNS = ["file", "split_start", "line"]


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    """Return a field's unquoted, unescaped value, or null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    encoded_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return spark.read.text(path, lineSep=line_sep).select(
        encoded_path.alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def _detect_file_layouts(
    text_df: DataFrame,
    header: Sequence[str],
    optional: Collection[str],
    line_end: str | None,
) -> DataFrame:
    """Detect each file's line ending and the indexes (``places``) of the ``header`` columns."""
    first_line = substring_index("text", (line_end or "\n")[-1], 1)
    files = text_df.groupBy("file").agg(
        min_by(first_line, when(col("split_start") == 0, col("line"))).alias("header"),
        count("*").alias("count"),
    )

    def find_column_index(name: str) -> Column:
        name_matches = transform(
            _extract_raw_fields(col("header")),
            lambda field: field.rlike(rf'(?i)\A\s*"?{name}"?\s*\z'),
        )
        return array_position(name_matches, True).cast("int") - 1

    uses_crlf = lit(line_end == "\r\n") if line_end else col("header").endswith("\r")
    indexes = array([find_column_index(name) for name in header])
    layouts = materialize(
        files.select(
            "file", "count", indexes.alias("places"), uses_crlf.alias("has_returns")
        ),
        "csv-layouts",
    )
    missing_names = [
        when(col("places")[i] < 0, name)
        for i, name in enumerate(header)
        if name not in optional
    ]
    if (
        invalid := layouts.select(url_decode("file"), coalesce(*missing_names))
        .dropna()
        .first()
    ):
        raise ValueError(f"The CSV file {invalid[0]} has no column {invalid[1]}")
    return layouts


def _extract_named_fields(
    records: DataFrame, header: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    text = col("text")
    has_trailing_cr = col("has_returns") & text.endswith("\r")
    record = when(has_trailing_cr, left(text, length(text) - 1)).otherwise(text)
    # The explode stops Spark from inlining the regex into every downstream filter on a field.
    fields_df = records.withColumn(
        "fields", explode(array(_extract_raw_fields(record)))
    )
    return fields_df.select(
        *extra_cols,
        *(
            _unquote_field(get("fields", col("places")[i])).alias(name.lower())
            for i, name in enumerate(header)
        ),
    )


def read_single_line_records(
    spark: SparkSession, path: str, header: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Parse lines, including headers, into strings plus ``file``, ``split_start`` and ``line``."""
    # Materialize once, because a second scan could produce different input splits.
    lines = materialize(_read_lines(spark, path, (line_end or "\n")[-1]), "csv-lines")
    layouts = _detect_file_layouts(lines, header, (), line_end)
    records = salted_join(lines, layouts, "file", spread_by="line", key_sizes=layouts)
    return _extract_named_fields(
        records, header, url_decode("file").alias("file"), *_CHUNK_KEY_COLUMNS[1:]
    )


def _chunk_lines(lines: DataFrame, line_sep: str) -> DataFrame:
    """Group lines into chunks, count their quotes and flag those that would end an open record."""
    sorted_lines = sort_array(collect_list(struct(col("line").alias("number"), "text")))
    text = col("text")
    return (
        lines.groupBy(
            "file", "split_start", expr(f"line div {LINES_PER_CHUNK}").alias("chunk")
        )
        .agg(
            concat(array_join(sorted_lines["text"], line_sep), lit(line_sep)).alias(
                "text"
            )
        )
        .withColumnRenamed("chunk", "line")
        .withColumn(
            "quotes", octet_length(text) - octet_length(replace(text, lit('"')))
        )
        .withColumn("closes", text.rlike(_OPEN_RECORD_END_PATTERN.format(end=line_sep)))
    )


def _chunk_states(chunks: DataFrame) -> DataFrame:
    """Flag chunks that start or end mid-record, and assign ids to the records that span chunks."""

    def add_running_total(df: DataFrame, name: str, value: Column) -> DataFrame:
        return add_preceding_totals(
            df, {name: value}, ["file"], ["split_start"], ["line"]
        )

    counts = add_running_total(chunks.drop("text"), "earlier", col("quotes"))
    counts = materialize(
        counts.withColumn("starts_inside", col("earlier") % 2 == 1), "quotes"
    )
    has_boundary = (~col("starts_inside") | col("closes")).cast("int")
    return add_running_total(counts, "first_record", has_boundary).select(
        *_CHUNK_KEY_COLUMNS,
        "starts_inside",
        ((col("earlier") + col("quotes")) % 2 == 1).alias("ends_inside"),
        "first_record",
        (col("first_record") + has_boundary).alias("last_record"),
    )


def read_multi_line_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    optional: Collection[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read the ``header`` columns as strings, one row per record. Quoted fields may span lines."""
    line_sep = (line_end or "\n")[-1]
    chunks = materialize(
        _chunk_lines(_read_lines(spark, path, line_sep), line_sep), "csv-chunks"
    )
    layouts = _detect_file_layouts(chunks, header, optional, line_end)
    quote_counts = chunks.groupBy("file").agg(F.sum("quotes").alias("quotes"))
    if (
        invalid := quote_counts.filter(col("quotes") % 2 == 1)
        .select(url_decode("file"))
        .first()
    ):
        raise ValueError(f"The CSV file {invalid[0]} has a quote that is never closed")

    states = salted_join(
        _chunk_states(chunks), layouts, "file", "line", key_sizes=layouts
    )
    requoted = concat(when(col("starts_inside"), '"').otherwise(""), "text")
    segments = (
        chunks.join(materialize(states, "csv-states"), _CHUNK_KEY_COLUMNS)
        .withColumn(
            "pieces",
            regexp_extract_all(requoted, lit(_RECORD_PATTERN.format(end=line_sep)), 1),
        )
        .withColumn("last", size("pieces") - 1)
        .select(
            *states.columns, "last", posexplode_outer("pieces").alias("place", "text")
        )
    )
    is_first = col("place") == 0
    text = col("text")
    is_header = is_first & (col("first_record") == 0)
    is_continuation = is_first & col("starts_inside")
    is_partial = is_continuation | (col("place") == col("last")) & col("ends_inside")

    # Only records that span a chunk boundary are shuffled again.
    record_id = when(is_continuation, col("first_record")).otherwise(col("last_record"))
    fragment = when(is_continuation, substr(text, lit(2))).otherwise(text).alias("text")
    sorted_fragments = sort_array(collect_list(struct("split_start", "line", fragment)))
    reassembled = (
        segments.filter(is_partial)
        .groupBy("file", record_id, "places", "has_returns")
        .agg(array_join(sorted_fragments["text"], "").alias("text"))
    )
    complete = segments.filter(~is_partial & ~is_header & ~text.isin("", "\r"))
    columns = ["places", "has_returns", "text"]
    return _extract_named_fields(
        complete.select(columns).union(reassembled.select(columns)), header
    )
