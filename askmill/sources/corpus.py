"""Storage for the corpus of cleaned, tagged questions that all downstream jobs read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askmill.sources import folders
from askmill.sources.tables import SCHEMAS
from askmill.sources.versioned import VersionedTable

CORPUS_NAME = "questions_clean"

CORPUS_SCHEMA = (
    f"{SCHEMAS['questions']}, body_clean string, text string, text_length int,"
    " tag_list array<string>, tags_string string, primary_tag string"
)
CORPUS_COLUMNS = [field.split()[0] for field in CORPUS_SCHEMA.split(",")]

# Each row stores three variants of its text, which Zstandard compresses much better than Snappy.
CORPUS_COMPRESSION = "zstd"

# Broadcast the ids of merged rows up to this limit, so reads avoid shuffling unchanged text.
MAX_BROADCAST_IDS = 4_000_000


def corpus_path(output_dir: str) -> str:
    """Return the path of the corpus under ``output_dir``."""
    return f"{output_dir}/{CORPUS_NAME}.parquet"


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Write the corpus as Parquet, overwriting any existing corpus and its merged updates."""
    folders.write_output(corpus, path, compression=CORPUS_COMPRESSION)


def append_to_corpus(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to the stored corpus. The append is idempotent for a given ``batch_id``.

    The whole batch is staged before any files are moved, so a retry moves only the remaining files.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/_batches/{batch_id:012d}"
    if not folders.is_complete(spark, staging_dir):
        write_corpus(df, staging_dir)
    folders.move_part_files(spark, staging_dir, path)
    folders.mark_complete(spark, path)


def corpus_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the stored corpus and its merged updates as a versioned table.

    Merged rows are stored in the ``_updates`` subfolder and reference their source update. A
    deleted question is kept as a tombstone row flagged ``removed``, so that an older,
    late-arriving update cannot restore it.
    """
    if not folders.is_complete(spark, path):
        raise FileNotFoundError(
            f"No complete corpus at {path}: run the {CORPUS_NAME} job first"
        )
    schema = (
        f"{CORPUS_SCHEMA}, update_id bigint, updated_at timestamp_ntz, removed boolean"
    )
    options = {
        "max_broadcast_keys": MAX_BROADCAST_IDS,
        "compression": CORPUS_COMPRESSION,
    }
    return VersionedTable(spark, f"{path}/_updates", schema, ["id"], path, **options)


def read_corpus(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the current corpus, optionally selecting ``columns``. Raise if it is incomplete."""
    df = corpus_table(spark, path).read()
    active_df = df.filter(~col("removed").eqNullSafe(True)).drop("removed")
    return active_df.select(*columns) if columns else active_df
